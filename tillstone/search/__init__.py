"""Full-text, substring and JSON search as Spark jobs. Every index is an ordinary Parquet table.

Documents are DataFrames with a unique `id` and the HTML text fields named in `analysis.FIELDS`.
"""
