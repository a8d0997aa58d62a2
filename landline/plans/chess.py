"""Chess statistics: landed JSON feeds -> raw elements -> typed list, profile and stats tables ->
leaderboards.

Three feeds land as whole JSON documents, each an outer array of objects:

* ``list``  -- ``{username, is_live}``
* ``info``  -- player profiles (followers, ids, status, country, joined, name, title, ...)
* ``stats`` -- ``{<username>: {fide, chess_blitz, chess_bullet, chess_rapid}}``; a mode is absent,
  an object, or an array of objects

A document that is not a valid JSON array (for example one cut off mid-file) is rejected whole.
Shredding is a per-row projection plus ``explode``; leaderboards are joins and aggregates. Top-1
with ties compares with a scalar subquery (``max``), never ``limit(1)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landline.functions import json_fields as J
from landline.operators.json_flatten import json_flatten
from landline.operators.latest import pick_per_key
from landline.session import materialize, new_run_dir
from landline.sources.large_files import JSON_ELEMENTS, RANGE_BYTES, split_records
from landline.tables import CHESS_LANDING, read_table

MODES = ("blitz", "bullet", "rapid")
INFO_COLUMNS = (
    "username", "followers", "country", "joined", "location", "name", "player_id", "status", "title", "primary_key",
)


# ---------------------------------------------------------------------------------------------
# Raw elements
# ---------------------------------------------------------------------------------------------

def parsed_documents(landing: DataFrame) -> DataFrame:
    """Landed files with ``_doc``, the parsed body (NULL when it is not JSON), parsed once."""
    return J.with_elements(landing.select("feed", "file_name", "modified_at", "body"), "body", "_doc")


def file_audit(landing: DataFrame) -> DataFrame:
    """Per landed file: number of elements loaded and whether the file was rejected."""
    return audit_of(parsed_documents(landing))


def audit_of(docs: DataFrame) -> DataFrame:
    """File audit of documents already carrying ``_doc``."""
    elements = F.col("_doc")
    return docs.select(
        "file_name", "feed",
        F.coalesce(F.size(elements), F.lit(0)).cast("bigint").alias("elements"),
        elements.isNull().alias("rejected"),
    )


def rejected_files(landing: DataFrame) -> DataFrame:
    """Landed files whose body is not a JSON array, kept whole."""
    return rejected_of(parsed_documents(landing))


def rejected_of(docs: DataFrame) -> DataFrame:
    """Rejected files among documents already carrying ``_doc``."""
    return docs.where(F.col("_doc").isNull()).select("feed", "file_name", "modified_at", "body")


def raw_elements(landing: DataFrame) -> DataFrame:
    """One row per array element of every valid file: feed, file_name, modified_at, position, element."""
    docs = J.with_elements(landing.select("feed", "file_name", "modified_at", "body"), "body", "doc").drop("body")
    arrays = docs.where(F.col("doc").isNotNull())
    return arrays.select("feed", "file_name", "modified_at", F.posexplode("doc").alias("position", "element"))


# ---------------------------------------------------------------------------------------------
# Typed tables
# ---------------------------------------------------------------------------------------------

def shred_list(elements: DataFrame) -> DataFrame:
    e = F.col("element")
    return elements.where(F.col("feed") == "list").select(
        J.text(e, "$.username").alias("username"), J.boolean(e, "$.is_live").alias("is_live")
    )


def _info_columns(e: Column) -> list[Column]:
    return [
        J.text(e, "$.username").alias("username"),
        J.whole_number(e, "$.followers").alias("followers"),
        J.text(e, "$.country").alias("country"),
        J.date_or_epoch(e, "$.joined").alias("joined"),
        J.text(e, "$.location").alias("location"),
        J.text(e, "$.name").alias("name"),
        J.whole_number(e, "$.player_id").alias("player_id"),
        J.text(e, "$.status").alias("status"),
        J.text(e, "$.title").alias("title"),
        J.whole_number(e, "$.primary_key").alias("primary_key"),
    ]


def shred_info(elements: DataFrame, keep_position: bool = False) -> DataFrame:
    """Ten typed profile columns per profile element (with file landing time and position if asked)."""
    extra = ["modified_at", "position"] if keep_position else []
    return elements.where(F.col("feed") == "info").select(*_info_columns(F.col("element")), *extra)


def load_profile_export(spark: SparkSession, path: str, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Typed profiles of JSON files that hold one array each, however large a file is.

    A file is read by many tasks, element by element. If it is not one whole JSON array, none of its
    elements is loaded and its name goes to ``root/quarantine``.
    """
    records = split_records(spark, path, JSON_ELEMENTS, f"{root}/records", range_bytes)
    opening, closing = r"^\s*\[", r"\]\s*$"
    first = F.col("number") == 0
    text = F.when(first, F.regexp_replace("text", opening, "")).otherwise(F.col("text"))
    text = F.when(F.col("last"), F.regexp_replace(text, closing, "")).otherwise(text)
    framed = (~first | F.col("text").rlike(opening)) & (~F.col("last") | F.col("text").rlike(closing)) & F.col("closed")
    texts = records.select("file_name", text.alias("text"), framed.alias("framed"), (first & F.col("last")).alias("only"))
    elements = J.with_parsed(texts.where("NOT (framed AND only AND trim(text) = '')"), "text", "element")
    elements.select("file_name", "element", (F.col("framed") & F.col("element").isNotNull()).alias("sound")).write.parquet(f"{root}/elements")
    elements = spark.read.parquet(f"{root}/elements")
    elements.where("NOT sound").select("file_name").distinct().write.parquet(f"{root}/quarantine")
    whole = elements.join(spark.read.parquet(f"{root}/quarantine"), "file_name", "left_anti")
    return whole.select(*_info_columns(F.col("element")))


def shred_stats_rows(elements: DataFrame) -> DataFrame:
    """Stats without ``primary_key``: one row per (username key, blitz, bullet and rapid record).

    Arrays of records multiply rows across modes; an absent mode or empty array keeps the player
    with NULL fields.
    """
    stats_docs = elements.where(F.col("feed") == "stats").select("element")
    per_player = json_flatten(stats_docs, "element", "u").where(F.col("u_key").isNotNull()).select(
        F.col("u_key").alias("username"), F.col("u_value").alias("_p")
    )
    p = F.col("_p")
    staged = per_player.select(
        "username", J.whole_number(p, "$.fide").alias("fide"),
        *[J.records(p, f"$.chess_{m}").alias(f"_{m}") for m in MODES],
    )
    for m in MODES:
        staged = staged.withColumn(f"_{m}", F.explode(f"_{m}"))
    cols = []
    for m in MODES:
        r = F.col(f"_{m}")
        cols += [
            J.whole_number(r, "$.last.rating").alias(f"last_{m}"),
            J.whole_number(r, "$.record.draw").alias(f"draw_{m}"),
            J.whole_number(r, "$.record.loss").alias(f"loss_{m}"),
            J.whole_number(r, "$.record.win").alias(f"win_{m}"),
        ]
    return staged.select(*cols, "fide", "username")


def last_games(elements: DataFrame) -> DataFrame:
    """One row per (username, mode, record) of the ratings feed with the UTC date of its last game."""
    stats_docs = elements.where(F.col("feed") == "stats").select("element")
    per_player = json_flatten(stats_docs, "element", "u").where(F.col("u_key").isNotNull()).select(
        F.col("u_key").alias("username"), F.col("u_value").alias("_p")
    )
    modes = F.array(*[
        F.struct(F.lit(m).alias("mode"), J.records(F.col("_p"), f"$.chess_{m}").alias("recs")) for m in MODES
    ])
    records = per_player.select("username", F.explode(modes).alias("_m")).select(
        "username", F.col("_m.mode").alias("mode"), F.explode("_m.recs").alias("_r")
    )
    return records.select("username", "mode", J.date_or_epoch(F.col("_r"), "$.last.date").alias("last_game"))


def recent_activity(elements: DataFrame) -> DataFrame:
    """Per mode and month of the last game: distinct players and records whose last game fell then."""
    dated = last_games(elements).where(F.col("last_game").isNotNull())
    return dated.groupBy("mode", F.year("last_game").alias("year"), F.month("last_game").alias("month")).agg(
        F.countDistinct("username").alias("players"), F.count(F.lit(1)).alias("records")
    )


def attach_primary_key(stats_rows: DataFrame, info: DataFrame) -> DataFrame:
    """Add the largest profile primary_key of exactly the same username (NULL without a profile).

    Done when the stats table is read, so that the arrival order of the feeds does not matter.
    """
    keys = info.where(F.col("username").isNotNull()).groupBy("username").agg(F.max("primary_key").alias("primary_key"))
    j = stats_rows.join(keys, "username", "left")
    cols = [c for c in stats_rows.columns if c != "username"]
    return j.select(*cols, "primary_key", "username")


def shred_stats(elements: DataFrame) -> DataFrame:
    return attach_primary_key(shred_stats_rows(elements), shred_info(elements))


def current_profiles(elements: DataFrame) -> DataFrame:
    """Latest profile per username: from the latest landed file, then the later array element."""
    info = shred_info(elements, keep_position=True).where(F.col("username").isNotNull())
    latest = pick_per_key(info, ["username"], [F.col("modified_at"), F.col("position")], largest=True)
    return latest.select(*INFO_COLUMNS)


def win_rates(stats: DataFrame) -> DataFrame:
    """Games played, wins and win rate per (username, mode) over rows with a complete record."""
    per_mode = F.explode(F.array(*[
        F.struct(F.lit(m).alias("mode"), F.col(f"win_{m}").alias("w"), F.col(f"loss_{m}").alias("l"),
                 F.col(f"draw_{m}").alias("d"))
        for m in MODES
    ])).alias("_r")
    rows = stats.select("username", per_mode).select("username", "_r.*").where(
        F.col("w").isNotNull() & F.col("l").isNotNull() & F.col("d").isNotNull()
    )
    g = rows.groupBy("username", "mode").agg(
        F.sum(F.col("w") + F.col("l") + F.col("d")).alias("games"), F.sum("w").alias("wins")
    )
    return g.select(
        "username", "mode", F.col("games").cast("bigint"), F.col("wins").cast("bigint"),
        F.try_divide(F.col("wins").cast("double"), F.col("games").cast("double")).alias("win_rate"),
    )


# ---------------------------------------------------------------------------------------------
# Leaderboards
# ---------------------------------------------------------------------------------------------

def best_by_mode(stats: DataFrame, info: DataFrame, mode: str = "blitz") -> DataFrame:
    """Profiles of every player at the top ``last_<mode>`` over all stats rows (ties kept)."""
    col = f"last_{mode}"
    top = stats.agg(F.max(col)).scalar()
    leaders = stats.where(F.col(col) == top).select(F.col("username").alias("_u"), F.col(col).alias(f"best_{mode}"))
    profiles = info.select("username")
    return profiles.join(leaders, profiles["username"] == leaders["_u"], "inner").select("username", f"best_{mode}")


def best_side_by_side(stats: DataFrame, info: DataFrame) -> DataFrame:
    """Every combination of the blitz, bullet and rapid leaders.

    Each part holds only the players tied at the top of one mode (times their repeated profiles),
    so the combination stays small unless very many players tie; :func:`leaders_by_mode` holds the
    same players without combining them.
    """
    parts = []
    for m in MODES:
        b = best_by_mode(stats, info, m)
        parts.append(b.select(F.col("username").alias(f"{m}_username"), f"best_{m}", F.lit(1).alias("_one")))
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "_one", "inner")
    return out.select("blitz_username", "best_blitz", "bullet_username", "best_bullet", "rapid_username", "best_rapid")


def leaders_by_mode(stats: DataFrame, info: DataFrame) -> DataFrame:
    """The best players of every mode, one row per mode and leader."""
    parts = [
        best_by_mode(stats, info, m).select(F.lit(m).alias("mode"), "username", F.col(f"best_{m}").alias("rating"))
        for m in MODES
    ]
    return reduce(DataFrame.unionByName, parts)


def _rank(ratings: DataFrame, groups: list[str], name: str) -> DataFrame:
    """``ratings`` with the rank of each rating in its group: 1 plus the number of higher ones.

    Ranks come from the number of players per rating, so no task sorts all players.
    """
    higher = Window.partitionBy(*groups).orderBy(F.col("rating").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = ratings.dropna(subset=groups).groupBy(*groups, "rating").count().select(
        *groups, "rating", (F.coalesce(F.sum("count").over(higher), F.lit(0)) + 1).alias(name)
    )
    return ratings.join(ranks, [*groups, "rating"], "left").select(*ratings.columns, name)


def player_standings(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every rated player's rank per mode, overall and within the country of the current profile."""
    by_mode = F.inline(F.array(*[F.struct(F.lit(m).alias("mode"), F.col(f"last_{m}").alias("rating")) for m in MODES]))
    rated = stats.where(F.col("username").isNotNull()).select("username", by_mode).where(F.col("rating").isNotNull())
    best = rated.groupBy("mode", "username").agg(F.max("rating").alias("rating"))
    players = materialize(best.join(profiles.select("username", "country"), "username", "left").select(
        "mode", "username", "rating", "country"
    ))
    return _rank(_rank(players, ["mode"], "overall_rank"), ["mode", "country"], "country_rank")


def _profile_stats_pairs(stats: DataFrame, info: DataFrame) -> DataFrame:
    s = stats.select(F.col("username").alias("_su"), "last_blitz", "fide")
    return info.join(s, info["username"] == s["_su"], "inner").drop("_su")


def best_named(stats: DataFrame, info: DataFrame) -> DataFrame:
    """Name, blitz rating and FIDE rating of the best blitz player among those with a profile."""
    pairs = _profile_stats_pairs(stats, info)
    top = pairs.agg(F.max("last_blitz")).scalar()
    return pairs.where(F.col("last_blitz") == top).select(
        F.coalesce("name", "username").alias("name"), F.col("last_blitz").alias("best_blitz"), "fide"
    )


def best_blitz_by_country(stats: DataFrame, info: DataFrame) -> DataFrame:
    """Per profile country, the best blitz player(s) with a profile."""
    pairs = _profile_stats_pairs(stats, info).where(F.col("country").isNotNull())
    tops = pairs.groupBy("country").agg(F.max("last_blitz").alias("_top")).where(F.col("_top").isNotNull())
    j = pairs.join(tops, "country", "inner").where(F.col("last_blitz") == F.col("_top"))
    return j.select("country", F.coalesce("name", "username").alias("name"), F.col("last_blitz").alias("best_blitz"), "fide")


def _desc(name: str, nulls_last: bool):
    return F.col(name).desc_nulls_last() if nulls_last else F.col(name).desc_nulls_first()


def rating_by_status(stats: DataFrame, info: DataFrame, nulls_last: bool = True) -> DataFrame:
    """Average ratings and players with a country per membership status (stats right-joined).

    Stats rows without a primary_key cannot match a profile; they bypass the join (an outer join
    would send every NULL key to one task) and join the NULL-status group directly.
    """
    ratings = ["last_blitz", "last_bullet", "last_rapid"]
    i = info.where(F.col("primary_key").isNotNull()).select(F.col("primary_key").alias("_pk"), "status", "country")
    keyed = stats.where(F.col("primary_key").isNotNull()).select("primary_key", *ratings)
    matched = i.join(keyed, i["_pk"] == keyed["primary_key"], "right").select("status", "country", *ratings)
    unkeyed = stats.where(F.col("primary_key").isNull()).select(
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("country"), *ratings
    )
    j = matched.unionByName(unkeyed)
    g = j.groupBy("status").agg(
        F.round(F.avg("last_blitz"), 2).alias("average_blitz"),
        F.round(F.avg("last_bullet"), 2).alias("average_bullet"),
        F.round(F.avg("last_rapid"), 2).alias("average_rapid"),
        F.count("country").alias("number_of_streamers"),
    )
    kept = g.where(F.col("average_blitz").isNotNull() | F.col("average_bullet").isNotNull() | F.col("average_rapid").isNotNull())
    return kept.orderBy(*[_desc(c, nulls_last) for c in
                          ("number_of_streamers", "average_blitz", "average_bullet", "average_rapid")])


def titled_count(info: DataFrame) -> DataFrame:
    return info.agg(F.count("title").alias("titled_players"))


def fide_ranking(stats: DataFrame, info: DataFrame) -> DataFrame:
    """Players with a FIDE rating, highest first, with profile username and title (by primary_key)."""
    s = stats.where(F.col("fide").isNotNull()).select(F.col("primary_key").alias("_pk"), "fide")
    j = info.join(s, info["primary_key"] == s["_pk"], "inner")
    return j.select("username", "title", "fide").orderBy(F.col("fide").desc())


def fide_by_title(stats: DataFrame, info: DataFrame) -> DataFrame:
    """Mean FIDE rating per title (profiles and stats joined on username), highest first."""
    s = stats.where(F.col("fide").isNotNull()).select(F.col("username").alias("_su"), "fide")
    i = info.where(F.col("title").isNotNull()).select("username", "title")
    j = i.join(s, i["username"] == s["_su"], "inner")
    return j.groupBy("title").agg(F.avg("fide").alias("average_fide")).orderBy(F.col("average_fide").desc())


def live_leaderboard(stats: DataFrame, info: DataFrame, live: DataFrame, nulls_last: bool = True) -> DataFrame:
    """Ratings of every live player, best blitz first, then bullet, then rapid; no limit.

    Missing ratings sort last by default, so an unrated player never leads.
    """
    s = stats.select(F.col("primary_key").alias("_pk"), "last_blitz", "last_bullet", "last_rapid")
    i = info.select("username", "primary_key", F.lower("username").alias("_lu"))
    on_air = live.where(F.col("is_live") == F.lit(True)).select(F.lower("username").alias("_lu"))
    j = i.join(s, i["primary_key"] == s["_pk"], "inner").join(on_air, "_lu", "inner")
    rated = j.where(F.col("last_blitz").isNotNull() | F.col("last_bullet").isNotNull() | F.col("last_rapid").isNotNull())
    return rated.select("username", "last_blitz", "last_bullet", "last_rapid").orderBy(
        *[_desc(c, nulls_last) for c in ("last_blitz", "last_bullet", "last_rapid")]
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables (batch reads of the landed files)
# ---------------------------------------------------------------------------------------------

def _elements(spark: SparkSession, tables: str) -> DataFrame:
    return raw_elements(read_table(spark, tables, "chess_landing"))


def _typed(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed stats, profiles and live list for the leaderboards, each computed once.

    Elements, profiles and stats are checkpointed: leaderboards read them several times (scalar
    subqueries, joins), and re-deriving stats from VARIANT values each time costs more than the
    checkpoints.
    """
    e = materialize(_elements(spark, tables))
    info = materialize(shred_info(e))
    stats = materialize(attach_primary_key(shred_stats_rows(e), info))
    return stats, info, shred_list(e)


def chess_shred_list_job(spark: SparkSession, tables: str) -> DataFrame:
    """Live-player list feed shredded into username and live flag."""
    return shred_list(_elements(spark, tables))


def chess_shred_info_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ten typed profile columns per profile element (with file landing time and position if asked)."""
    return shred_info(_elements(spark, tables))


def chess_shred_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ratings feed shredded into one row per player and record, with primary_key looked up."""
    return shred_stats(_elements(spark, tables))


def chess_current_profiles_job(spark: SparkSession, tables: str) -> DataFrame:
    """Latest profile per username: from the latest landed file, then the later array element."""
    return current_profiles(_elements(spark, tables))


def chess_recent_activity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per mode and month of the last game: distinct players and records whose last game fell then."""
    return recent_activity(_elements(spark, tables))


def chess_win_rates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Games played, wins and win rate per (username, mode) over rows with a complete record."""
    return win_rates(shred_stats_rows(_elements(spark, tables)))


def chess_best_by_mode_job(spark: SparkSession, tables: str) -> DataFrame:
    """Top players of each mode written as one table per mode; returns the blitz table."""
    stats, info, _ = _typed(spark, tables)
    root = new_run_dir(spark, "chess_best_by_mode")
    for mode in MODES:
        best_by_mode(stats, info, mode).write.parquet(f"{root}/best_{mode}")
    return spark.read.parquet(f"{root}/best_blitz")


def chess_best_side_by_side_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every combination of the blitz, bullet and rapid leaders."""
    stats, info, _ = _typed(spark, tables)
    return best_side_by_side(stats, info)


def chess_leaders_by_mode_job(spark: SparkSession, tables: str) -> DataFrame:
    """The best blitz, bullet and rapid players, one row per mode and leader."""
    stats, info, _ = _typed(spark, tables)
    return leaders_by_mode(stats, info)


def chess_player_standings_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rank of every rated player per game mode, overall and within the player's country."""
    elements = _elements(spark, tables)
    return player_standings(shred_stats(elements), current_profiles(elements))


def chess_best_named_job(spark: SparkSession, tables: str) -> DataFrame:
    """Name, blitz rating and FIDE rating of the best blitz player among those with a profile."""
    stats, info, _ = _typed(spark, tables)
    return best_named(stats, info)


def chess_best_blitz_by_country_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per profile country, the best blitz player(s) with a profile."""
    stats, info, _ = _typed(spark, tables)
    return best_blitz_by_country(stats, info)


def chess_rating_by_status_job(spark: SparkSession, tables: str) -> DataFrame:
    """Average ratings and players with a country per membership status (stats right-joined)."""
    stats, info, _ = _typed(spark, tables)
    return rating_by_status(stats, info)


def chess_titled_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Number of profiles with a title."""
    return titled_count(shred_info(_elements(spark, tables)))


def chess_fide_ranking_job(spark: SparkSession, tables: str) -> DataFrame:
    """Players with a FIDE rating, highest first, with profile username and title (by primary_key)."""
    stats, info, _ = _typed(spark, tables)
    return fide_ranking(stats, info)


def chess_fide_by_title_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mean FIDE rating per title (profiles and stats joined on username), highest first."""
    stats, info, _ = _typed(spark, tables)
    return fide_by_title(stats, info)


def chess_live_leaderboard_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ratings of every live player, best blitz first, then bullet, then rapid; no limit."""
    stats, info, live = _typed(spark, tables)
    return live_leaderboard(stats, info, live)


def chess_feed_ingest_job(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Catch-up run of the incremental chess ingest; returns the per-file audit. Resumes on ``root``."""
    from landline.streaming import chess_feeds
    from landline.streaming.runner import CATCH_UP, stream_table

    root = root or new_run_dir(spark, "chess_feed_ingest")
    landing = stream_table(spark, tables, CHESS_LANDING, "chess_landing.parquet")
    chess_feeds.catch_up(spark, landing, root, CATCH_UP)
    return chess_feeds.audit(spark, root)


LEADERBOARDS = (
    "best_blitz", "best_bullet", "best_rapid", "best_side_by_side", "leaders_by_mode", "best_named", "rating_by_status",
    "titled_count", "fide_ranking", "fide_by_title", "live_leaderboard",
)


def write_leaderboards(stats: DataFrame, info: DataFrame, live: DataFrame, root: str) -> dict[str, str]:
    """Compute every leaderboard and write each as a table under ``root/leaderboards``."""
    built = {
        "best_blitz": best_by_mode(stats, info, "blitz"),
        "best_bullet": best_by_mode(stats, info, "bullet"),
        "best_rapid": best_by_mode(stats, info, "rapid"),
        "best_side_by_side": best_side_by_side(stats, info),
        "leaders_by_mode": leaders_by_mode(stats, info),
        "best_named": best_named(stats, info),
        "rating_by_status": rating_by_status(stats, info),
        "titled_count": titled_count(info),
        "fide_ranking": fide_ranking(stats, info),
        "fide_by_title": fide_by_title(stats, info),
        "live_leaderboard": live_leaderboard(stats, info, live),
    }
    paths = {}
    for name in LEADERBOARDS:
        paths[name] = f"{root}/leaderboards/{name}"
        built[name].write.mode("overwrite").parquet(paths[name])
    return paths


def chess_landing_to_leaderboards_job(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files -> raw and typed tables -> every leaderboard; returns the live leaderboard."""
    from landline.streaming import chess_feeds
    from landline.streaming.runner import CATCH_UP, stream_table

    root = new_run_dir(spark, "chess_landing_to_leaderboards")
    landing = stream_table(spark, tables, CHESS_LANDING, "chess_landing.parquet")
    chess_feeds.catch_up(spark, landing, root, CATCH_UP)
    stats, info, live = chess_feeds.typed_tables(spark, root)
    paths = write_leaderboards(materialize(stats), info, live, root)
    board = spark.read.parquet(paths["live_leaderboard"])
    return board.orderBy(
        F.col("last_blitz").desc_nulls_last(), F.col("last_bullet").desc_nulls_last(), F.col("last_rapid").desc_nulls_last()
    )
