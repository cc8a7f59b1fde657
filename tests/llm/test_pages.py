import glob
import gzip
import time

from sparktally.llm.html_text import extract_main_text, fitted_tree, main_text
from sparktally.llm.warc_derivatives import derive_records, digest, write_warc

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<header class="site"><a href="/">Home</a> Daily paper</header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div id="cookie-notice">We use cookies to make this site better for all of its many readers.</div><!-- <p>hidden</p> -->
<article><header><h1>A  title</h1></header><p><b>First &amp; <i>second</i><br>line<p>Caf&eacute; 1 &lt; 2 <a href="x>y">linked</a>.</p><p>No.</p>
<div class="ad">Buy this now, it is cheap and good.</div><form>Name <input name="n"></form></article>
<aside>Read more of it</aside><section class="comments"><p>I think that this is a very good article indeed, thank you for it.</p></section>
<footer>&copy; Paper</footer></body></html>"""
MAIN = "A title\nFirst & second line\nCafé 1 < 2 linked.\nNo."
LONG = "word " * 80
PLAIN = f"<body><ul><li><a href=a>x</a><li><a href=b>y</a></ul><div>{LONG}</div><div>{LONG}</div><ul><li><a href=c>z</a></ul></body>"


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav>only</nav>"), (5, "u", PLAIN), (6, "u", "<p>" * 5000 + "<" * 5000), (7, "v", PAGE)]
    result = {r.page_id: r for r in extract_main_text(spark.createDataFrame([(*r, 1) for r in rows], "page_id bigint, url string, html string, text int")).collect()}
    assert len(result) == len(rows) and result[1].text == result[7].text == MAIN and result[1].n_chars == len(MAIN)
    assert [result[i].text for i in (2, 3, 4)] == ["", "", ""]
    assert result[5].text == "\n".join([LONG.strip()] * 2)
    assert extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []


def test_layout_names_do_not_hide_the_article():
    text = "The first part of a made-up article.\nIts second part, with some more words in it."
    inner = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    tree = fitted_tree()
    for page in (f'<body class="single right-sidebar"><article>{inner}</article></body>',
                 f'<body><div class="content no-sidebar">{inner}</div></body>',
                 f'<body><article class="post comments-open">{inner}</article></body>'):
        assert main_text(page, tree) == text
    for name in ("right-sidebar", "cookie-notice", "site_header", "comment-list", "x ads", "related-posts"):
        assert main_text(f'<body><article>{inner}<div class="{name}"><p>Not part of it.</p></div></article></body>', tree) == text
    assert main_text(f'<body><div class="sidebar"><p>{LONG}</p><p>{LONG * 2}</p></div></body>', tree).split("\n")[-1] == (LONG * 2).strip()


def test_pages_without_marks():
    tree = fitted_tree()
    sentence = "This made-up sentence has seventeen words, which is about as long as short paragraphs on plain pages are."
    links = "".join(f'<li><a href="/{i}">Page {i}</a></li>' for i in range(4))
    lines = ["A heading", sentence, sentence[5:], sentence]
    page = "<h1>A heading</h1>" + "".join(f"<p>{x}</p>" for x in lines[1:])
    assert main_text(f"<body>{page}</body>", tree) == "\n".join(lines)
    assert main_text(f"<body><ul>{links}</ul>{page}<ul>{links}</ul></body>", tree).split("\n")[-3:] == lines[1:]
    short = [f"Short paragraph number {i} of them." for i in range(7)]
    assert main_text(f'<body><div class="wrapper">{"".join(f"<p>{x}</p>" for x in short)}</div></body>', tree) == "\n".join(short)


def test_tags_are_read_as_browsers_do():
    tree = fitted_tree()
    many = " ".join(f'data-{i}="{i}>"' for i in range(500))
    for tag in (f"<p {many}>", "<p title=Bob's>", "<p title='a > b' x>", '<p title="Bob\'s">', "<p a=1 <b>", f"<script {many}>var a = '<p>';</script><p>"):
        assert main_text(f"<article>{tag}Text of it.</p><p>It's more.</p></article>", tree) == "Text of it.\nIt's more."
    assert main_text("<article><p>Text.</p><p title='never closed", tree) == "Text."
    for name in ("fb-comments", "disqus_thread", "commentlist"):
        assert main_text(f'<article><p>Text.</p><div id="{name}"><p>I liked it.</p></div></article>', tree) == "Text."


def test_stray_tags_take_little_time():
    began = time.process_time()
    assert main_text("<article><p>Text.</p>" + "<div>" * 20_000 + "</form>" * 20_000 + "<a" * 20_000, fitted_tree()) == "Text."
    assert time.process_time() - began < 2


def test_derived_records_round_trip(spark, scratch):
    headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nServer: x"
    rows = [("<urn:uuid:1>", "http://a.example/", "2026-01-01T00:00:00Z", headers, PAGE, None, "x"),
            ("<urn:uuid:2>", "http://b.example/", "2026-01-01T00:00:00Z", None, None, "sha1:KNOWN", "x")]
    schema = "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string, block string"
    records = derive_records(spark.createDataFrame(rows, schema))
    by = {(r.refers_to, r.record_type): r for r in records.collect()}
    assert len(by) == 4 and len({r.record_id for r in by.values()}) == 4
    assert "source-Server: x\r\n" in by["<urn:uuid:1>", "metadata"].block and digest(PAGE) in by["<urn:uuid:1>", "metadata"].block
    assert by["<urn:uuid:2>", "conversion"].block == "" and by["<urn:uuid:2>", "conversion"].source_digest == "sha1:KNOWN"
    assert "Café 1 < 2 linked." in by["<urn:uuid:1>", "conversion"].block and "hidden" not in by["<urn:uuid:1>", "conversion"].block
    write_warc(records.coalesce(1), f"{scratch}/warc")
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch}/warc/*.gz"))
    found = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        length = int(fields["Content-Length"])
        assert digest(rest[:length].decode()) == fields["WARC-Block-Digest"] and rest[length:length + 4] == b"\r\n\r\n"
        assert by[fields["WARC-Refers-To"], fields["WARC-Type"]].record_id == fields["WARC-Record-ID"]
        data, found = rest[length + 4:], found + 1
    assert found == 4
