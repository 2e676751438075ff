"""Incremental loaders on Structured Streaming.

* ``ice_stream``: raw extent files as they land, parsed with the batch parser;
* ``shipping_stream``: cargo reports as they land.

Each micro-batch appends what it adds (``parts``), and reading merges it, so the
stored table after every batch equals a batch load of everything consumed.
"""
