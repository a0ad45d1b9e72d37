"""Batch answers to logged query requests.

Each request is answered as the service would answer it on its own, but all
requests are answered together with joins instead of one scan per request.

``scope`` names columns of both the requests and the results, such as the run
that published them: a request then meets only results with equal values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions import canonical_category, canonical_country, parse_bound, utc_date
from riskflow.functions.numbers import DECIMAL_LITERAL
from riskflow.operators.search import DEFAULT_LIMIT, company_country_index, name_key

INTEGER_LITERAL = r"^[+-]?[0-9]+$"
# Scores are hundredths from 0 to 100; a threshold above the top matches nothing.
_TOP_CENTS = 10_000


def _is_decimal(c: Column) -> Column:
    return F.trim(c).rlike(DECIMAL_LITERAL)


def _threshold_cents(c: Column) -> Column:
    """Smallest whole number of hundredths that satisfies ``score >= value``."""
    text = F.trim(c)
    about = text.try_cast("double")
    exact = F.ceil(text.try_cast("decimal(38,10)") * 100)
    # Doubles decide outside the range of scores, where a decimal may not hold the value.
    return F.when(about > 100, F.lit(_TOP_CENTS + 1)).when(about <= 0, F.lit(0)).otherwise(exact).cast("int")


def answer_company_lookups(requests: DataFrame, profiles: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per name-lookup request: found, and the matched profile's fields."""
    reqs = requests.filter(F.col("route") == "/companies/{name}").select(
        "request_id", *scope, F.when(F.col("name") != "", name_key(F.col("name"))).alias("_k")
    )
    best = profiles.groupBy(*scope, name_key(F.col("company_name")).alias("_k")).agg(
        F.min_by(F.struct("company_name", "risk_score", "risk_level"), F.col("company_name")).alias("_p")
    )
    return reqs.join(best, [*scope, "_k"], "left").select(
        "request_id",
        F.col("_p").isNotNull().alias("found"),
        F.col("_p.company_name").alias("company_name"),
        F.col("_p.risk_score").alias("risk_score"),
        F.col("_p.risk_level").alias("risk_level"),
    )


def _profile_threshold_counts(profiles: DataFrame, scored: DataFrame, asked: DataFrame, scope: Sequence[str]) -> DataFrame:
    """For every (level key, country key, threshold t) in ``asked``: profiles with score >= t.

    Each profile is counted under its level and under 'any level' (null), and
    under each of its countries and 'any country' (null).  The thresholds asked for
    join the running sum over scores with no profiles of their own, so the table
    has at most a row per score that occurs and per threshold asked for.
    """
    idx = company_country_index(scored, scope).select(*scope, "company_name", "countries")
    p = profiles.select(*scope, "company_name", F.upper("risk_level").alias("level"),
                        F.round(F.col("risk_score") * 100).cast("int").alias("cents")).join(idx, [*scope, "company_name"], "left")
    by_level = p.select(
        *scope,
        F.explode(F.array(F.col("level"), F.lit(None).cast("string"))).alias("level_key"),
        F.concat(F.coalesce(F.col("countries"), F.array().cast("array<string>")),
                 F.array(F.lit(None).cast("string"))).alias("_countries"),
        "cents",
    )
    expanded = by_level.select(*scope, "level_key", F.explode("_countries").alias("country_key"), "cents")
    keys = [*scope, "level_key", "country_key"]
    hist = expanded.groupBy(*keys, "cents").agg(F.count(F.lit(1)).alias("n"))
    thresholds = asked.select(*keys, F.col("t").alias("cents")).filter("cents >= 0").distinct().withColumn("n", F.lit(0).cast("long"))
    points = hist.unionByName(thresholds).groupBy(*keys, "cents").agg(F.sum("n").alias("n"))
    down = Window.partitionBy(*keys).orderBy(F.col("cents").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return points.select(*keys, F.col("cents").alias("t"), F.sum("n").over(down).alias("at_least"))


def answer_company_filters(requests: DataFrame, profiles: DataFrame, scored: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per company-filter request: valid, and the number of profiles returned."""
    reqs = requests.filter(F.col("route") == "/companies")
    valid = (F.col("minimum_score").isNull() | _is_decimal(F.col("minimum_score"))) & (
        F.col("row_limit").isNull() | F.trim(F.col("row_limit")).rlike(INTEGER_LITERAL)
    )
    # A whole number beyond a long limits nothing, or everything if it is negative.
    beyond = F.when(F.trim("row_limit").startswith("-"), F.lit(-1)).otherwise(F.lit((1 << 63) - 1)).cast("long")
    limit = F.coalesce(F.trim(F.col("row_limit")).try_cast("long"), beyond)
    shaped = reqs.select(
        "request_id", *scope,
        valid.alias("valid"),
        F.when(F.col("risk_level") != "", F.upper("risk_level")).alias("level_key"),
        F.when(F.col("country") != "", F.lower(F.trim("country"))).alias("country_key"),
        F.coalesce(_threshold_cents(F.col("minimum_score")), F.lit(0)).alias("t"),
        F.when(F.col("row_limit").isNull(), F.lit(DEFAULT_LIMIT).cast("long")).otherwise(limit).alias("_limit"),
    )
    counts = _profile_threshold_counts(profiles, scored, shaped, scope)
    cond = (
        shaped["level_key"].eqNullSafe(counts["level_key"])
        & shaped["country_key"].eqNullSafe(counts["country_key"])
        & (shaped["t"] == counts["t"])
    )
    for c in scope:
        cond = cond & (shaped[c] == counts[c])
    joined = shaped.join(counts, cond, "left").select(
        shaped["request_id"], shaped["valid"], shaped["_limit"], F.coalesce(counts["at_least"], F.lit(0)).alias("_n")
    )
    returned = F.when(F.col("_limit") > 0, F.least(F.col("_n"), F.col("_limit"))).otherwise(F.col("_n"))
    return joined.select("request_id", "valid", F.when(F.col("valid"), returned).cast("long").alias("returned"))


def _with_key_variants(cells: DataFrame, rest: list[str]) -> DataFrame:
    """Each cell listed under every combination of 'any' (null) for the three equality keys."""
    none = F.lit(None).cast("string")
    variants = F.array(*[
        F.struct(
            (F.col("ck") if a else none).alias("ck"),
            (F.col("category") if b else none).alias("cat"),
            (F.col("ctry") if c else none).alias("ctry"),
        )
        for a in (True, False) for b in (True, False) for c in (True, False)
    ])
    return cells.select(F.explode(variants).alias("_v"), *rest).select("_v.ck", "_v.cat", "_v.ctry", *rest)


def _event_base(scored: DataFrame, scope: Sequence[str]) -> DataFrame:
    return scored.select(
        *scope,
        name_key(F.col("company_name")).alias("ck"), "category", F.lower("country").alias("ctry"),
        "published_at", "score_cents",
    )


def _day_cells(scored: DataFrame, used: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Scored events counted per key variant, UTC day and score.

    Bounded by the calendar span and the 10,001 score values per key, not by
    the number of events; only key variants some request uses are kept.
    """
    keys = [*scope, "ck", "cat", "ctry"]
    by_day = _event_base(scored, scope).groupBy(
        *scope, "ck", "category", "ctry", utc_date(F.col("published_at")).alias("day"), "score_cents"
    ).agg(F.count(F.lit(1)).alias("n"))
    cells = _with_key_variants(by_day, [*scope, "day", "score_cents", "n"])
    cells = cells.join(used, [cells[k].eqNullSafe(used[k]) for k in keys], "left_semi")
    return cells.groupBy(*keys, "day", "score_cents").agg(F.sum("n").alias("n"))


def _second_cells(scored: DataFrame, used: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Scored events counted per key variant, second and score, for partial days."""
    keys = [*scope, "ck", "cat", "ctry"]
    by_second = _event_base(scored, scope).groupBy(*scope, "ck", "category", "ctry", "published_at", "score_cents").agg(
        F.count(F.lit(1)).alias("n"))
    cells = _with_key_variants(by_second, [*scope, "published_at", "score_cents", "n"])
    cells = cells.join(used, [cells[k].eqNullSafe(used[k]) for k in keys], "left_semi")
    return cells.withColumn("day", utc_date(F.col("published_at")))


def answer_event_searches(requests: DataFrame, scored: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per event-search request: filters given, accepted, matching events.

    A request's date range is split into whole days, counted from per-day
    cells, and at most two partial days (bounds with a time of day), counted
    from per-second cells of that day only.  The work per request is bounded
    by the length of its range and the score range, whatever the volume of
    events.
    """
    reqs = requests.filter(F.col("route") == "/events")
    filters = (
        sum(F.col(c).isNotNull().cast("int") for c in ("company", "category", "min_score", "country"))
        + (F.col("start_date").isNotNull() | F.col("end_date").isNotNull()).cast("int")
    )
    start = parse_bound(F.col("start_date"), end=False)
    end = parse_bound(F.col("end_date"), end=True)
    bounds_ok = (F.coalesce(F.col("start_date"), F.lit("")) == "") | start.isNotNull()
    bounds_ok = bounds_ok & ((F.coalesce(F.col("end_date"), F.lit("")) == "") | end.isNotNull())
    accepted = (filters >= 2) & (F.col("min_score").isNull() | _is_decimal(F.col("min_score"))) & bounds_ok
    unknown = F.lit("\u0000unknown")
    shaped = reqs.select(
        "request_id", *scope, filters.cast("int").alias("filters"), accepted.alias("accepted"),
        F.when(F.col("company") != "", name_key(F.col("company"))).alias("ck"),
        F.when(F.col("category") != "", F.coalesce(canonical_category(F.col("category")), unknown)).alias("cat"),
        F.when(F.col("country") != "", F.lower(canonical_country(F.col("country")))).alias("ctry"),
        F.coalesce(_threshold_cents(F.col("min_score")), F.lit(0)).alias("t"),
        F.when(F.col("start_date") != "", start).alias("s"),
        F.when(F.col("end_date") != "", end).alias("e"),
    ).checkpoint(eager=True)
    # Checkpoints below: the shaped requests, the cells and the per-pair day
    # counts are each read by several branches; computing them once keeps the
    # plan from repeating the text rules and the scans in every branch.
    keys = [*scope, "ck", "cat", "ctry"]
    tuple_cols = keys + ["t", "s", "e"]
    day_us = 86_400_000_000
    asked = shaped.filter("accepted").select(*tuple_cols).distinct()
    s_day, e_day = utc_date(F.col("s")), utc_date(F.col("e"))
    s_partial = F.col("s").isNotNull() & (F.unix_micros("s") % day_us != 0)
    e_partial = F.col("e").isNotNull() & (F.unix_micros("e") % day_us != day_us - 1)
    asked = asked.select(
        *tuple_cols,
        F.when(F.col("s").isNull(), F.lit(None)).when(s_partial, F.date_add(s_day, 1)).otherwise(s_day).alias("lo"),
        F.when(F.col("e").isNull(), F.lit(None)).when(e_partial, F.date_sub(e_day, 1)).otherwise(e_day).alias("hi"),
        s_partial.alias("s_part"),
        (e_partial & ~(s_partial & (s_day == e_day))).alias("e_part"),
        s_day.alias("s_day"), e_day.alias("e_day"),
    )

    used = asked.select(*keys).distinct()
    days = _day_cells(scored, used, scope).checkpoint(eager=True)

    def on_keys(a, c):
        return [a[k].eqNullSafe(c[k]) for k in keys]

    # Whole days: per (key variant, threshold) pair, events at or above the
    # threshold counted per day and summed over days, so a request's range is
    # two lookups.  Pairs leave out the dates, so there are far fewer of them
    # than requests, and each pair's running sum spans at most its calendar.
    pairs = asked.select(*keys, "t").distinct()
    per_day = pairs.join(days, on_keys(pairs, days) + [days["score_cents"] >= pairs["t"]]).groupBy(
        *[pairs[k] for k in keys], pairs["t"], days["day"]).agg(F.sum(days["n"]).alias("n")).checkpoint(eager=True)
    pair_cols = keys + ["t"]
    by_day = Window.partitionBy(*pair_cols).orderBy("day")
    # The days that requests ask for join the sum with no events of their own.
    asked_days = asked.select(*pair_cols, F.explode(F.array("hi", F.date_sub("lo", 1))).alias("day")).filter("day IS NOT NULL")
    summed = per_day.unionByName(asked_days.distinct().withColumn("n", F.lit(0).cast("long"))).groupBy(*pair_cols, "day").agg(F.sum("n").alias("n"))
    running = summed.select(
        *pair_cols, F.col("day").alias("d"),
        F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
    ).checkpoint(eager=True)
    span = per_day.groupBy(*pair_cols).agg(
        F.sum("n").alias("total"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))

    def upto(frame: DataFrame, day_col: str, name: str) -> DataFrame:
        """Events of the pair up to and including ``day_col`` (null day = all days)."""
        # Fresh column names per lookup keep the two lookups apart.
        sp = span.select(*[F.col(c).alias(f"_{name}_{c}") for c in span.columns])
        dn = running.select(*[F.col(c).alias(f"_{name}_{c}") for c in running.columns])

        def pair_match(other):
            return [frame[k].eqNullSafe(other[f"_{name}_{k}"]) for k in keys] + [frame["t"] == other[f"_{name}_t"]]

        total, first_day, last_day = (F.col(f"_{name}_{c}") for c in ("total", "first_day", "last_day"))
        day = F.col(day_col)
        clamped = frame.join(sp, pair_match(sp), "left").withColumn(
            "_d", F.when(day.isNotNull() & (day >= first_day) & (day < last_day), day))
        looked = clamped.join(dn, [clamped[k].eqNullSafe(dn[f"_{name}_{k}"]) for k in keys]
                              + [clamped["t"] == dn[f"_{name}_t"], clamped["_d"] == dn[f"_{name}_d"]], "left")
        value = (
            F.when(total.isNull(), F.lit(0))
            .when(day.isNull() | (day >= last_day), total)
            .when(day < first_day, F.lit(0))
            .otherwise(F.col(f"_{name}_upto"))
        )
        return looked.select(*[clamped[c] for c in frame.columns], value.cast("long").alias(name))

    ranged = asked.select(*tuple_cols, "lo", "hi", F.date_sub("lo", 1).alias("_before"))
    with_hi = upto(ranged, "hi", "_to_hi")
    with_lo = upto(with_hi.withColumn("_lo_probe", F.when(F.col("lo").isNotNull(), F.col("_before"))),
                   "_lo_probe", "_to_lo")
    full = with_lo.select(
        *tuple_cols,
        F.when(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") > F.col("hi")), F.lit(0))
        .when(F.col("lo").isNull(), F.col("_to_hi"))
        .otherwise(F.col("_to_hi") - F.col("_to_lo")).alias("n"),
    )
    # Second-level cells are needed only when some bound has a time of day.
    if asked.filter("s_part OR e_part").limit(1).count() == 0:
        counted = full.groupBy(*tuple_cols).agg(F.sum("n").cast("long").alias("matches"))
        return _attach_matches(shaped, counted, tuple_cols)
    seconds = _second_cells(scored, used, scope)
    first = asked.filter("s_part")
    first_n = first.join(seconds, on_keys(first, seconds) + [
        seconds["day"] == first["s_day"], seconds["score_cents"] >= first["t"],
        seconds["published_at"] >= first["s"],
        first["e"].isNull() | (seconds["published_at"] <= first["e"]),
    ]).groupBy(*[first[c] for c in tuple_cols]).agg(F.sum(seconds["n"]).alias("n"))
    last = asked.filter("e_part")
    last_n = last.join(seconds, on_keys(last, seconds) + [
        seconds["day"] == last["e_day"], seconds["score_cents"] >= last["t"],
        seconds["published_at"] <= last["e"],
        last["s"].isNull() | (seconds["published_at"] >= last["s"]),
    ]).groupBy(*[last[c] for c in tuple_cols]).agg(F.sum(seconds["n"]).alias("n"))
    counted = full.unionByName(first_n).unionByName(last_n).groupBy(*tuple_cols).agg(
        F.sum("n").cast("long").alias("matches"))
    return _attach_matches(shaped, counted, tuple_cols)


def _attach_matches(shaped: DataFrame, counted: DataFrame, tuple_cols: list[str]) -> DataFrame:
    out = shaped.join(counted, [shaped[c].eqNullSafe(counted[c]) for c in tuple_cols], "left")
    return out.select(
        shaped["request_id"], "filters", "accepted",
        F.when(F.col("accepted"), F.coalesce(F.col("matches"), F.lit(0))).cast("long").alias("matches"),
    )
