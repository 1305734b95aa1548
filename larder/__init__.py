"""Spark jobs for tables and streams of titled item lists (recipes, baskets, tagged documents).

The package ingests list records from files or message streams, cuts them into count batches,
trains vocabularies, embeddings, hash indexes and clusters on growing batch prefixes, and
answers whole tables of questions at once: best matches for a set of items, nearest records
to a titled one, and the records that share its cluster.

Layout:
    sources/    table, CSV, batch-folder and message readers and writers
    functions/  column expressions (list text, JSON payloads, vector arithmetic)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs over a folder of tables, one per question or report
    streaming/  Structured Streaming jobs over a message topic
"""
