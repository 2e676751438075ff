"""Jobs: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding one Parquet table per name
(``ice_lines``, ``ice_extent``, ``shipping_stats``, ``shipping_reports``,
``route_economics``, ``sanction_counts``). Jobs that write tables put them
in a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
The DataFrame-level functions beside each job take frames and parameters
and are what other code composes.
"""
