"""tesserae: DataFrame jobs for text corpora, social posts, market trades and media catalogues.

The package is organised by what each layer does:

- ``sources``   readers and writers (Parquet tables, text corpora, delimited and CSV files, JSON,
                 key/value and report sinks, URL fetching)
- ``functions`` Column expressions (tokens, list literals, counts with K/M suffixes, UTC hours, packed records)
- ``operators`` reusable DataFrame operators (lookups, top-k per group, inverted index, multi-hot flags,
                 windowed counts, validation with quarantine)
- ``plans``     the end-to-end jobs, one module per domain
- ``streaming`` Structured Streaming runners (file-sink archives, windowed counts, running totals)

Every function is a lazy ``DataFrame -> DataFrame`` transformation unless its name says it writes.
"""
