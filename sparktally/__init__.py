"""sparktally: counting at scale over text, graphs and item streams on Spark.

The package is organised by role:

* ``sources``   - readers and cleaners that turn raw tables, text files and
                  streams into the canonical inputs (documents, edges, items).
* ``functions`` - column expressions: tokenising, the seeded hash families.
* ``operators`` - DataFrame-to-DataFrame building blocks (word counts,
                  triangle counting, Count Sketch, item statistics).
* ``plans``     - end-to-end queries and batch jobs over a folder of tables.
* ``streaming`` - Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"
