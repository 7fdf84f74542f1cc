"""docshift: move nested test-reporting documents into relational tables with Spark.

The package turns exported document collections (user accounts, projects,
test runs, test-item trees, log lines, stored files and saved UI
definitions) into flat relational tables with dense surrogate keys, ready to
bulk-load into a relational database, and plans the relocation of the stored
files.  Everything is expressed with Spark DataFrames so one code path serves
a laptop and a large cluster.

Layout:

* ``sources``   -- reading collections with declared schemas, writing tables,
                   id-map persistence and file relocation.
* ``operators`` -- table operators free of domain column names (filters,
                   joins, numbering, reshaping, aggregation).
* ``functions`` -- column expressions (hashes, encodings, JSON documents).
* ``plans``     -- the entity jobs composed from the operators.
* ``streaming`` -- continuous migration of log documents.
* ``jobs``      -- one function per published table, ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
