"""DNS enrichment over stored lookups.

Live lookups are slow, not repeatable and unsafe to rerun inside Spark tasks,
so they are done once per distinct host by the resolver job and stored as
``dns_answers`` rows. Everything here reads that table:

* a host key normalizes the queried name (lower case, one trailing dot off);
* a lookup groups its answer rows; the *current* lookup of a host is the one
  with the latest ``resolved_at``, ties to the larger ``lookup_id`` - picked
  with a ``max`` over a struct, which aggregates partially, so a host with
  very many lookups never lands in one task;
* five features are derived from the current lookup and joined to URL rows
  by their DNS host, one row out per row in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.functions.lexical import DNS_FEATURES
from linkscope.functions.urls import ensure_scheme, with_parts
from linkscope.operators.joins import lookup_join

OK = "ok"
RETRY_STATUSES = ["timeout", "servfail"]
_DOTTED = r"^[0-9]+(?:\.[0-9]+)*\z"


def host_key(host: Column) -> Column:
    """Normalized host name: lower case with one trailing dot removed."""
    return F.regexp_replace(F.lower(host), r"\.\z", "")


def lookups(answers: DataFrame) -> DataFrame:
    """One row per ``(host, lookup_id)`` from answer rows.

    Columns: host, lookup_id, resolved_at, status, n_answers (distinct answer
    ranks), first_address (trimmed address at the lowest rank, or NULL) and
    addresses (the set of trimmed addresses).
    """
    rows = answers.dropDuplicates().select(
        host_key(F.col("host")).alias("host"), "lookup_id", "resolved_at", "status",
        "answer_rank", F.trim(F.col("address")).alias("address"),
    )
    ranked = F.when(F.col("answer_rank").isNotNull(), F.col("address"))
    return rows.groupBy("host", "lookup_id").agg(
        F.max("resolved_at").alias("resolved_at"),
        F.max("status").alias("status"),
        F.count_distinct("answer_rank").cast("int").alias("n_answers"),
        F.min_by(ranked, F.when(F.col("answer_rank").isNotNull(), F.col("answer_rank"))).alias("first_address"),
        F.collect_set("address").alias("addresses"),
    )


def lookup_states(answers: DataFrame) -> DataFrame:
    """One row per ``(host, lookup_id)`` with what merging needs to know of it.

    Columns: host, lookup_id, resolved_at, status and found, the distinct answers
    (answer_rank, address) in rank order.
    """
    ranked = F.when(F.col("answer_rank").isNotNull(), F.struct("answer_rank", F.trim("address").alias("address")))
    return answers.groupBy(host_key(F.col("host")).alias("host"), "lookup_id").agg(
        F.max("resolved_at").alias("resolved_at"), F.max("status").alias("status"),
        F.array_sort(F.collect_set(ranked)).alias("found"))


def latest_states(states: DataFrame) -> DataFrame:
    """The latest lookup of each host: greatest ``resolved_at``, ties to the larger id."""
    best = F.max(F.struct("resolved_at", "lookup_id", "status", "found"))
    return (states.groupBy("host").agg(best.alias("c"))
            .select("host", "c.lookup_id", "c.resolved_at", "c.status", "c.found"))


def merge_states(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """``stored`` latest lookups with those of ``batch`` merged in by host.

    Answers of one lookup that came in different batches are put together. The pick
    depends on the rows alone, so batches may come in any split or order, or twice.
    """
    whole = stored.unionByName(batch).groupBy("host", "lookup_id").agg(
        F.max("resolved_at").alias("resolved_at"), F.max("status").alias("status"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"))
    return latest_states(whole)


def describe_states(states: DataFrame) -> DataFrame:
    """Lookups with the number of their answers and the first address."""
    return states.select(
        "host", "lookup_id", "resolved_at", "status",
        F.size(F.array_distinct("found.answer_rank")).alias("n_answers"),
        F.get("found", 0)["address"].alias("first_address"))


def current_lookups(answers: DataFrame) -> DataFrame:
    """One row per host key holding its current lookup.

    Columns: host, lookup_id, resolved_at, status, n_answers, first_address.
    """
    return describe_states(latest_states(lookup_states(answers)))


def host_features(current: DataFrame) -> DataFrame:
    """Five DNS features per host key from its current lookup.

    When the status is ``ok`` and the first address is dotted digits:
    answer count, number of dotted parts, their decimal sum, 1, and the host
    length. Otherwise - failures and non-dotted answers such as IPv6 text -
    all five are 0.
    """
    a = F.col("first_address")
    good = (F.col("status") == OK) & F.coalesce(a.rlike(_DOTTED), F.lit(False))
    parts = F.split(a, r"\.")
    octet_sum = F.aggregate(parts, F.lit(0).cast("bigint"),
                            lambda acc, x: acc + F.coalesce(x.try_cast("bigint"), F.lit(0).cast("bigint")))
    zero = F.lit(0)
    return current.select(
        "host",
        F.when(good, F.col("n_answers")).otherwise(zero).cast("int").alias("num_dns_answers"),
        F.when(good, F.size(parts)).otherwise(zero).cast("int").alias("num_ip_octets"),
        F.when(good, octet_sum.try_cast("int")).otherwise(zero).cast("int").alias("sum_ip_octets"),
        good.cast("int").alias("has_ip_address"),
        F.when(good, F.length("host")).otherwise(zero).cast("int").alias("domain_length"),
    )


def with_dns_host(rows: DataFrame, url_col: str = "url", out: str = "dns_host") -> DataFrame:
    """Adds the host each row's URL resolves through, NULL when there is none.

    The two parses (of the URL, then of its lookup form) are separate
    projections, so neither is re-evaluated for every field read from it.
    """
    first = with_parts(rows, url_col, "_p0")
    lookup_form = first.withColumn("_dns_url", ensure_scheme(F.col(url_col), F.col("_p0"))).drop("_p0")
    second = with_parts(lookup_form, "_dns_url", "_p1").drop("_dns_url")
    host = F.regexp_replace(F.col("_p1.host"), r"\.\z", "")
    return second.withColumn(out, F.when(F.col("_p1.valid") & (F.col("_p1.host") != ""), host)).drop("_p1")


def lookup_hosts(rows: DataFrame) -> DataFrame:
    """Distinct DNS hosts of URL rows with the number of rows needing each.

    ``rows`` must be one row per record (e.g. distinct ``_c0``) with ``url``.
    """
    return (with_dns_host(rows.select("url")).where(F.col("dns_host").isNotNull())
            .groupBy("dns_host").agg(F.count(F.lit(1)).alias("n_rows")))


def enrich(rows: DataFrame, features: DataFrame, url_col: str = "url", **join_options) -> DataFrame:
    """Attach the five DNS features to each row by its DNS host.

    Rows without a host, without a stored lookup, or whose lookup failed get
    zeros. ``features`` is :func:`host_features` output (one row per host),
    so the join never multiplies rows; hot hosts are handled by
    :func:`linkscope.operators.joins.lookup_join`.
    """
    keyed = with_dns_host(rows, url_col, "_dns_host")
    right = features.withColumnRenamed("host", "_dns_host")
    joined = lookup_join(keyed, right, "_dns_host", **join_options)
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in DNS_FEATURES}).drop("_dns_host")


def pending_hosts(hosts: DataFrame, current: DataFrame) -> DataFrame:
    """Hosts the resolver still has to look up.

    ``never`` when no lookup is stored, ``retry`` when the current lookup
    failed transiently (timeout, servfail). Hosts whose lookup succeeded or
    failed for good are done and never re-resolved.
    """
    state = current.select(F.col("host").alias("dns_host"), "status")
    joined = hosts.join(state, "dns_host", "left")
    reason = (F.when(F.col("status").isNull(), F.lit("never"))
              .when(F.col("status").isin(RETRY_STATUSES), F.lit("retry")))
    return (joined.select("dns_host", reason.alias("reason"), "n_rows")
            .where(F.col("reason").isNotNull()))


def answer_changes(answers: DataFrame) -> DataFrame:
    """Hosts whose successful lookups disagree with each other.

    One row per host with at least two distinct ``ok`` lookups: how many,
    how many distinct first addresses and answer sets, and whether the sets
    changed.
    """
    ok = lookups(answers).where(F.col("status") == OK)
    return (ok.groupBy("host").agg(
        F.count_distinct("lookup_id").alias("n_ok_lookups"),
        F.count_distinct("first_address").alias("n_first_addresses"),
        F.count_distinct(F.array_sort("addresses")).alias("n_answer_sets"),
    ).where(F.col("n_ok_lookups") >= 2)
        .withColumn("changed", F.col("n_answer_sets") > 1))


def status_summary(answers: DataFrame) -> DataFrame:
    """Lookups, hosts and answer rows per stored status value."""
    rows = answers.dropDuplicates()
    return rows.groupBy("status").agg(
        F.count_distinct("lookup_id").alias("n_lookups"),
        F.count_distinct(host_key(F.col("host"))).alias("n_hosts"),
        F.count("address").alias("n_answers"),
    )
