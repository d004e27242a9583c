"""Resolve conflicts over unique names in request order, accepting or rejecting whole requests.

A request succeeds unless an earlier *successful* request claimed one of its names. A rejection can
therefore free a name for a later request, and this can cascade through chains of any length.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, min_by

from starline.operators.batches import Rows, map_groups
from starline.operators.components import connected_components
from starline.operators.groups import salted_join, salts_in_group
from starline.sources.scratch import Scratch


def refused_requests(claims: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each rejected ``request_id`` once, given distinct ``(request_id, name)`` claims.

    One set-based pass resolves nearly all requests: those that are first for all their names, and
    those that conflict with such a request. The rest are split into connected components with no
    names in common, and each component is processed independently in request order.
    """
    is_rejected = col("lost")
    blocked, n_unresolved = scratch.keep_measured(
        _blocked_claims(claims), count_if(~is_rejected)
    )
    rejected = blocked.filter(is_rejected).select("request_id")
    if not n_unresolved:
        return rejected
    unresolved = blocked.filter(~is_rejected)
    components = connected_components(
        unresolved.selectExpr("request_id AS a", "first AS b"), scratch
    )
    labelled = unresolved.join(components.toDF("request_id", "group"), "request_id")
    group_claims = labelled.select("group", "request_id", "name")
    group_rejections = map_groups(
        group_claims,
        ["group"],
        _reject_conflicting_requests,
        "request_id long",
        ["request_id"],
    )
    return rejected.unionByName(scratch.keep(group_rejections))


def _blocked_claims(claims: DataFrame) -> DataFrame:
    """Return the contested claims of requests that are not first for all their names.

    A request is flagged ``lost`` and reduced to one row if it conflicts with a request that is
    first for all its names and so guaranteed to succeed. Window partitions stay small: each holds
    the claims of one request, which arrived as a single row.
    """
    request_window = Window.partitionBy("request_id")
    by_request = claims.repartition("request_id")
    name_stats = (
        by_request.withColumn("wanted", count("*").over(request_window))
        .groupBy("name")
        .agg(
            F.min("request_id").alias("first"),
            min_by("wanted", "request_id").alias("first_wants"),
            count("*").alias("claimants"),
            salts_in_group("request_id"),
        )
    )
    first_succeeds = count("*").over(Window.partitionBy("first")) == col("first_wants")
    contested = name_stats.withColumn("is_taken", first_succeeds).filter(
        "claimants > 1"
    )
    status_cols = {
        "behind": bool_or(col("first") != col("request_id")).over(request_window),
        "lost": bool_or("is_taken").over(request_window),
        "least_name": F.min("name").over(request_window),
    }
    return (
        salted_join(by_request, contested, ["name"], "request_id")
        .withColumns(status_cols)
        .filter("behind AND (NOT lost OR name = least_name)")
        .select("request_id", "name", "first", "lost")
    )


def _reject_conflicting_requests(_group: tuple, claims: Rows) -> Rows:
    claimed_names = set()
    for request_id, request_claims in groupby(claims, itemgetter(0)):
        names = [name for _, name in request_claims]
        if claimed_names.isdisjoint(names):
            claimed_names.update(names)
        else:
            yield (request_id,)
