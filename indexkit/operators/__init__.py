"""DataFrame operators.

Every operator takes ``by``, a list of entity key columns, so one job runs
the same computation for any number of entities; ``by=[]`` treats the whole
frame as one entity. Whole-series statistics are computed at period grain
(one row per entity and period), where windows partitioned by ``by`` are
cheap, or as an aggregate joined back when the input is raw facts.
"""
