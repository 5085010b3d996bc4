"""Diagnostics of the landed data: aliases, redundant exports, conflicting copies, formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.config import METRICS
from gaugeqc.functions import parse_reading_time, strip_ws
from gaugeqc.operators.clean import alias_map, dealt_out, rule_matches
from gaugeqc.operators.joins import attach_totals
from gaugeqc.operators.profile import rank_rows
from gaugeqc.session import checkpoint_dir

VALUE_COLUMNS = (*METRICS, "quality")


def alias_candidates(readings: DataFrame) -> DataFrame:
    """Station ids that look like one site under two names.

    A pair qualifies when station_b is station_a followed by '_' and more text, and
    both have the same number of distinct readable times, first and last time. Each
    id is joined only to its own '_'-delimited prefixes, never to every other id.
    """
    ts = parse_reading_time("timestamp")
    stats = (
        readings.select("station_id", ts.alias("ts"))
        .where(F.col("ts").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count_distinct("ts").alias("n"),
            F.min("ts").alias("first_reading"),
            F.max("ts").alias("last_reading"),
        )
    )
    b = stats.select(
        F.col("station_id").alias("station_b"),
        "n",
        "first_reading",
        "last_reading",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("station_id") - 2, F.lit(1)))).alias("_p"),
    ).where(F.substring("station_b", F.col("_p") + 1, F.lit(1)) == "_")
    b = b.where(F.length("station_b") > F.col("_p") + 1).withColumn(
        "station_a", F.substring("station_b", F.lit(1), F.col("_p"))
    )
    a = stats.select(F.col("station_id").alias("station_a"), "n", "first_reading", "last_reading")
    return b.join(a, ["station_a", "n", "first_reading", "last_reading"]).select(
        "station_a", "station_b", "n", "first_reading", "last_reading"
    )


def connected_components(edges: DataFrame, src: str = "station_a", dst: str = "station_b") -> DataFrame:
    """Label every node of an undirected graph with the smallest node id of its component.

    Each round takes the smallest label among a node's neighbours, then jumps each
    label to its own label's label (pointer jumping), so a chain of any length
    collapses in a logarithmic number of rounds. Labels only ever decrease, so the
    loop ends when a round changes nothing. Each round is checkpointed to the shared
    folder to keep lineage short. Returns node, group_id, group_size.
    """
    checkpoint_dir(edges.sparkSession)
    und = edges.select(F.col(src).alias("node"), F.col(dst).alias("nbr")).unionByName(
        edges.select(F.col(dst).alias("node"), F.col(src).alias("nbr"))
    ).distinct().checkpoint()
    labels = und.groupBy("node").agg(F.least(F.min("nbr"), F.first("node")).alias("label")).checkpoint()
    while True:
        offered = labels.select(F.col("node").alias("nbr"), F.col("label"))
        proposed = und.join(offered, "nbr").select("node", "label")
        spread = proposed.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        targets = spread.select(F.col("node").alias("label"), F.col("label").alias("_jump"))
        nxt = (
            spread.join(targets, "label", "left")
            .select("node", F.least(F.col("label"), F.coalesce("_jump", "label")).alias("label"))
            .checkpoint()
        )
        changed = nxt.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old"))
        labels = nxt
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node"), F.col("label").alias("group_id"), "group_size")


def alias_groups(readings: DataFrame) -> DataFrame:
    """Station ids that are transitively one site, with one proposed canonical id per group."""
    cc = connected_components(alias_candidates(readings))
    return cc.select(F.col("node").alias("station_id"), "group_id", "group_size")


def alias_rules_proposal(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Alias rules, ready for review, that would merge every alias group into its canonical id.

    Each id of a group other than its canonical one (the group's smallest id) that no
    existing rule maps yet gets one proposed rule: pattern is the id itself,
    canonical_id and canonical_name are the canonical station's. New rules continue
    the existing rule_id numbering and take a priority after every existing rule, so
    approving them never overrides a rule already in force. In a LIKE pattern '_'
    matches any character, so matches_only_alias tells whether the pattern, run
    against every landed station id, matches its alias alone; a reviewer tightens
    the others before approving.

    Everything is sized by stations, not readings: the readings are reduced to one
    row per station id before any join.
    """
    groups = alias_groups(readings)
    members = groups.where(F.col("station_id") != F.col("group_id"))
    covered = alias_map(members, rules).select("station_id")
    todo = members.join(covered, "station_id", "left_anti")
    names = readings.groupBy("station_id").agg(F.min("station_name").alias("canonical_name"))
    proposed = todo.join(names.withColumnRenamed("station_id", "group_id"), "group_id", "left").select(
        F.col("station_id").alias("alias_id"),
        F.col("station_id").alias("pattern"),
        F.col("group_id").alias("canonical_id"),
        "canonical_name",
        "group_size",
    )
    ids = readings.select("station_id").distinct()
    reach = (
        rule_matches(ids, proposed.select(F.col("alias_id").alias("rule_id"), F.lit(0).alias("priority"),
                                          "pattern", "canonical_id", "canonical_name"))
        .groupBy(F.col("rule_id").alias("alias_id"))
        .agg((F.count(F.lit(1)) == 1).alias("matches_only_alias"))
    )
    checked = proposed.join(reach, "alias_id", "left")
    totals = rules.agg(
        F.coalesce(F.max("rule_id"), F.lit(0)).alias("_last_rule"),
        F.coalesce(F.max("priority"), F.lit(0)).alias("_last_priority"),
    )
    ranked = attach_totals(rank_rows(checked, "canonical_id", "alias_id"), totals)
    return ranked.select(
        (F.col("_last_rule") + F.col("rank")).cast("long").alias("rule_id"),
        (F.col("_last_priority") + 1).cast("int").alias("priority"),
        "pattern",
        "canonical_id",
        "canonical_name",
        "alias_id",
        "group_size",
        F.coalesce("matches_only_alias", F.lit(False)).alias("matches_only_alias"),
    )


def redundant_exports(aliased: DataFrame) -> DataFrame:
    """Compare each station's export files pairwise, time by time.

    A file's version of a time is its row with the lowest line_no. shared_rows counts
    times in both files, conflicting_rows those whose values differ (NULL equals
    NULL). A pair is redundant when both files hold the same times and none conflict.

    Pairs are never formed per time. Each time is summarised by a pattern: the files
    holding it, each tagged with the class of its version (files with equal values
    share a class). Times of one station nearly all share a few patterns, so the
    times are counted per pattern and file pairs are expanded once per pattern.
    """
    rows = aliased.where(F.col("ts").isNotNull())
    versions = rows.groupBy("station_id", "source_file", "ts").agg(
        F.min(F.struct("line_no", *VALUE_COLUMNS)).alias("_v")
    )
    values = F.struct(*[F.col(f"_v.{c}") for c in VALUE_COLUMNS])
    classed = versions.withColumn(
        "_class", F.dense_rank().over(Window.partitionBy("station_id", "ts").orderBy(values))
    )
    patterns = (
        classed.groupBy("station_id", "ts")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("source_file").alias("f"), F.col("_class").alias("c")))).alias("_p"))
        .groupBy("station_id", "_p")
        .agg(F.count(F.lit(1)).alias("_times"))
    )
    n = F.size("_p")
    pairs = patterns.select(
        "station_id",
        "_times",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
                    lambda i: F.transform(
                        F.sequence(i + 1, F.greatest(n - 1, i + 1)),
                        lambda j: F.struct(F.get(F.col("_p"), i).alias("a"), F.get(F.col("_p"), j).alias("b")),
                    ),
                )
            )
        ).alias("_pair"),
    ).where((n >= 2) & F.col("_pair.b").isNotNull())
    shared = pairs.groupBy(
        "station_id", F.col("_pair.a.f").alias("file_a"), F.col("_pair.b.f").alias("file_b")
    ).agg(
        F.sum("_times").alias("shared_rows"),
        F.sum(F.when(F.col("_pair.a.c") != F.col("_pair.b.c"), F.col("_times")).otherwise(0)).alias("conflicting_rows"),
    )
    # A file without any readable time still takes part, with no times.
    per_file = aliased.groupBy("station_id", "source_file").agg(F.count_distinct("ts").alias("_n"))
    fa = per_file.select("station_id", F.col("source_file").alias("file_a"), F.col("_n").alias("_na"))
    fb = per_file.select("station_id", F.col("source_file").alias("file_b"), F.col("_n").alias("_nb"))
    # One row per pair of a station's files: the output itself, files per station are few.
    file_pairs = fa.join(fb, "station_id").where(F.col("file_a") < F.col("file_b"))
    out = file_pairs.join(shared, ["station_id", "file_a", "file_b"], "left")
    shared_n = F.coalesce("shared_rows", F.lit(0)).cast("long")
    conflicts = F.coalesce("conflicting_rows", F.lit(0)).cast("long")
    return out.select(
        "station_id",
        "file_a",
        "file_b",
        shared_n.alias("shared_rows"),
        conflicts.alias("conflicting_rows"),
        ((F.col("_na") == shared_n) & (F.col("_nb") == shared_n) & (conflicts == 0)).alias("is_redundant"),
    )


def conflicting_duplicates(aliased: DataFrame) -> DataFrame:
    """Station times reported with at least two different value versions, and the row kept."""
    rows = aliased.where(F.col("ts").isNotNull()).select("station_id", "ts", "source_file", "line_no", "loaded_at", *VALUE_COLUMNS)
    g = dealt_out(rows, "station_id", "ts").groupBy("station_id", "ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("n_versions"),
        F.min(F.struct("source_file", "line_no", "loaded_at")).alias("_kept"),
    )
    return g.where(F.col("n_versions") >= 2).select(
        "station_id",
        "ts",
        "n_rows",
        "n_versions",
        F.col("_kept.source_file").alias("kept_source_file"),
        F.col("_kept.line_no").alias("kept_line_no"),
    )


def timestamp_format_profile(readings: DataFrame) -> DataFrame:
    """Shapes of the raw timestamp text per station: unreadable, padded, t_separated or plain."""
    t = F.col("timestamp")
    shape = (
        F.when(parse_reading_time(t).isNull(), F.lit("unreadable"))
        .when(strip_ws(t) != t, F.lit("padded"))
        .when(t.contains("T"), F.lit("t_separated"))
        .otherwise(F.lit("plain"))
    )
    return readings.groupBy("station_id", shape.alias("shape")).agg(F.count(F.lit(1)).alias("n"))


def repeated_rows_audit(readings: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct rows, repeats, distinct (line, load) pairs, re-landed lines.

    Identical copies collapse in map-side partial aggregation before any shuffle.
    """
    cols = readings.columns
    per_row = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    rows = per_row.groupBy("source_file").agg(
        F.sum("_c").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    per_load = readings.groupBy("source_file", "line_no", "loaded_at").agg(F.count(F.lit(1)).alias("_c"))
    per_line = per_load.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_loads"))
    lines = per_line.groupBy("source_file").agg(
        F.sum("_loads").alias("distinct_lines"), F.count_if(F.col("_loads") > 1).alias("relanded_lines")
    )
    return rows.join(lines, "source_file", "left").select(
        "source_file",
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.coalesce("distinct_lines", F.lit(0)).cast("long").alias("distinct_lines"),
        F.coalesce("relanded_lines", F.lit(0)).cast("long").alias("relanded_lines"),
    )
