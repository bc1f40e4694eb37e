"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of ``links`` (a, b): the smallest id reachable.

    Each round joins every component to the smallest of its neighbours and
    keeps only the links between different components, so the table of links
    shrinks by half at least and the number of rounds stays logarithmic.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    members = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        # Smallest neighbour or itself; then that one's own choice.
        step = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("to")), "component_steps")
        jump = step.select(F.col("id").alias("to"), F.col("to").alias("component"))
        step = stored(step.join(jump, "to").select("id", "component"), "component_steps")
        if members is None:
            members = step
        else:
            later = step.select(F.col("id").alias("component"), F.col("component").alias("next"))
            members = stored(
                members.join(later, "component", "left").select("id", F.coalesce("next", "component").alias("component")),
                "components",
            )
        a, b = (step.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component")) for end in "ab")
        links = stored(
            links.join(a, "a")
            .join(b, "b")
            .select(F.least("a_component", "b_component").alias("a"), F.greatest("a_component", "b_component").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
    return members if members is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))
