"""Named views for SQL users, over stored scores and route alternatives.

The views hold no rows of their own: a query over them reads the tables as they
are, and Spark pushes its filters and columns down to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indexkit.operators.alternatives import pivot_alternatives
from indexkit.plans.common import CANDIDATE, ROUTE_GROUP, Tables
from indexkit.plans.history import current_rows
from indexkit.plans.reports import SCORE_COLUMNS, with_yearly_figures

# One row per corridor of either view: its latest score and cargo, and how its
# candidate routes compare. The best pair has the largest saving, then the first
# ports, NULLs last.
OVERVIEW = """
with latest as (
    select corridor, max(struct(year, score, shipping_volume_mt)) as w
    from v_dashboard_main group by corridor
),
routes as (
    select corridor, count(saving_pct) as pairs, count_if(saving_pct > 0) as shorter,
           min(struct(-saving_pct as loss, origin_port is null as no_origin, origin_port, dest_port is null as no_dest, dest_port))
               filter (where saving_pct is not null) as best
    from v_route_comparison group by corridor
)
select coalesce(l.corridor, r.corridor) as corridor, l.w.year, l.w.score, l.w.shipping_volume_mt,
       coalesce(r.pairs, 0) as pairs, coalesce(r.shorter, 0) as shorter,
       r.best.origin_port as best_origin, r.best.dest_port as best_dest, cast(-r.best.loss as decimal(10,1)) as best_saving_pct
from latest l full join routes r on l.corridor = r.corridor
"""


def create_views(t: Tables) -> None:
    """Register ``v_dashboard_main`` (the current stored scores with each
    year's September ice and total cargo) and ``v_route_comparison`` in the
    session of ``t``; views of these names are replaced."""
    scores = current_rows(t.metric_runs).select("corridor", "year", *SCORE_COLUMNS)
    with_yearly_figures(scores, t.ice_extent, t.shipping_stats).createOrReplaceTempView("v_dashboard_main")
    pivot_alternatives(t.route_economics, ROUTE_GROUP, candidate=CANDIDATE).createOrReplaceTempView("v_route_comparison")


def corridor_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the views, and sum both up in one row per corridor."""
    create_views(Tables(spark, tables_dir))
    return spark.sql(OVERVIEW)
