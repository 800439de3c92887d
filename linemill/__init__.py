"""linemill: batch analytics over line-oriented text, expressed as Spark DataFrame jobs.

The library counts words and word pairs, builds inverted indexes by document and by
byte offset, joins child-parent edge lists to themselves, parses fixed-width weather
records, integer lists and CSV loan logs, and produces globally numbered sorts.

Layout:

* ``functions``  -- column expressions (tokenizers, guarded integer parsing, fields).
* ``sources``    -- reading the input tables or raw text files, and the text sinks.
* ``operators``  -- DataFrame-to-DataFrame building blocks (parsers, tokens, ordering,
  graph walks, sketches, incremental merges).
* ``plans``      -- one function per job, ``job(spark, data_dir) -> DataFrame``.
* ``streaming``  -- Structured Streaming versions of the counting jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
