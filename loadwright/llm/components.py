"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations is logarithmic in the component size. Each iteration is materialized, so losing
an executor costs only one iteration. A node's neighbours are never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from loadwright.llm.execution import keep
from loadwright.llm.skew import with_group_aggregates
from loadwright.scratch import Scratch


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, root) rows for ``edges_df``, a two-column table of undirected edges.

    A node's root is the smallest node in its component. Root nodes get no row of their own.
    """
    edges_df = edges_df.toDF("node", "other").where("node != other")
    while True:
        symmetric_df = edges_df.distinct().selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbours_df, _, metrics = keep(
            scratch,
            with_group_aggregates(
                symmetric_df, "node", "other", least=F.min("other"), degree=count("*")
            ),
            unsettled=count_if(expr("other < node AND degree > 1")),
        )
        if not metrics["unsettled"]:
            return neighbours_df.where("other < node").selectExpr(
                "node", "other AS root"
            )
        large_star_df = neighbours_df.where("other > node").selectExpr(
            "other AS node", "least(node, least) AS other"
        )
        edges_df = with_group_aggregates(
            large_star_df, "node", "other", least=F.min("other")
        ).selectExpr("if(other = least, node, other) AS node", "least AS other")
