"""Seeded hash families as pure Spark column expressions.

Every hash here is exact integer arithmetic on 64-bit longs, so results are
reproducible across runs, partitionings and engines (the same formulas are
written in SQL in the tests).  Products are reduced modulo the prime before
they could overflow, which keeps ANSI mode happy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prime of the vertex-colouring hash h(x) = ((a*x + b) mod p) mod C.
COLOR_PRIME = 8191
# Mersenne prime 2^31 - 1 used by the Count Sketch hash families.
SKETCH_PRIME = 2147483647
SKETCH_COEFFICIENTS = 9


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def md5_prefix_int(*parts) -> Column:
    """The first 8 hex digits of md5 of the parts joined by ':', as a long in [0, 2^32)."""
    text = F.concat_ws(":", *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def seeded_coefficient(seed, rep, j, prime: int) -> Column:
    """Coefficient j of hash number ``rep`` for ``seed``: 1 + md5 prefix mod (prime - 1).

    Lands in [1, prime - 1].  ``seed`` and ``rep`` may be columns, so one
    expression serves every configuration row of a runs table.
    """
    return (F.lit(1) + F.pmod(md5_prefix_int(seed, rep, j), F.lit(prime - 1))).cast("long")


def vertex_color(x, a, b, colors, prime: int = COLOR_PRIME) -> Column:
    """h(x) = ((a*x + b) mod p) mod C with non-negative remainders, for signed ids.

    ``x`` is reduced modulo p first, so a*x never overflows; ids equal modulo p
    share a colour.
    """
    p = F.lit(prime)
    xr = F.pmod(_col(x).cast("long"), p)
    return F.pmod(F.pmod(_col(a).cast("long") * xr + _col(b).cast("long"), p),
                  _col(colors).cast("long")).cast("int")


def edge_bucket(u, v, seed, buckets) -> Column:
    """Random bucket in [0, buckets) of the undirected edge {u, v}, u < v, fixed by seed.

    A hash linear in u and v would correlate the three edges of a triangle, so
    this uses md5 of "seed:u:v".
    """
    return F.pmod(md5_prefix_int(seed, u, v), _col(buckets).cast("long")).cast("int")


def sketch_coefficients(seed, row) -> list[Column]:
    """The coefficients k0..k8 of sketch row ``row`` for ``seed``, each in [1, p - 1]."""
    return [seeded_coefficient(seed, row, j, SKETCH_PRIME) for j in range(SKETCH_COEFFICIENTS)]


def sketch_bucket_and_sign(item, coefficients, width) -> tuple[Column, Column]:
    """Bucket in [0, width) and sign +1/-1 of ``item`` for one sketch row.

    ``coefficients`` are k0..k8 of :func:`sketch_coefficients` (columns, so they
    are computed once per row of a small parameter table and joined in).
    All 64 bits of the item count: x is the sum of its three limbs of 22, 22 and
    20 bits, times k6, k7 and k8, mod p = 2^31 - 1, so two items that meet in one
    row differ in the others.  The bucket is ((k0*x + k1) mod p) mod w; the sign
    comes from the parity of the cubic k2*x^3 + k3*x^2 + k4*x + k5 mod p (Horner,
    reduced after each step), which is four-wise independent as the second-moment
    bound needs.
    """
    p = F.lit(SKETCH_PRIME)
    k = [_col(c).cast("long") for c in coefficients]
    item = _col(item).cast("long")
    limb = F.lit((1 << 22) - 1)
    x = F.pmod(item.bitwiseAND(limb) * k[6] + F.shiftright(item, 22).bitwiseAND(limb) * k[7]
               + F.shiftrightunsigned(item, 44) * k[8], p)
    bucket = F.pmod(F.pmod(k[0] * x + k[1], p), _col(width).cast("long")).cast("int")
    poly = F.pmod(k[2] * x + k[3], p)
    poly = F.pmod(poly * x + k[4], p)
    poly = F.pmod(poly * x + k[5], p)
    sign = (F.lit(2) * F.pmod(poly, F.lit(2)) - F.lit(1)).cast("int")
    return bucket, sign
