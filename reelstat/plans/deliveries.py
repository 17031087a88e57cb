"""What deliveries change: recovered records, catalogue versions, and effects on genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.operators.joins import catalogue_ids, genre_links, with_links
from reelstat.operators.running import running_before
from reelstat.plans.catalogue import catalogue_one_row_per_movie
from reelstat.plans.ingest import QUARANTINE_COLUMNS, catalogue_upsert, invalid_movie_lines, typed_movie_records
from reelstat.schemas import MOVIE_COLUMNS, RATING_COLUMNS
from reelstat.session import materialize
from reelstat.sources.lines import parse_movie_lines, parse_rating_lines

# Lines of one file that are put in order together; a larger file is several blocks.
BLOCK_LINES = 65_536


def split_movie_records(spark: SparkSession, lines: DataFrame, quarantine: str) -> DataFrame:
    """Catalogue records that line breaks inside a text field cut into several lines.

    A record is cut inside quotes, so it begins at a line with an odd number
    of quotes and ends at the next such line.  Only lines that are no record by
    themselves take part.  Files are scanned in blocks, and each block learns the
    open quote, if any, from those before it.  Where a line could end one record
    and begin the next, the earlier record has it.  Invalid lines that belong to no
    recovered record are written to ``quarantine``.
    """
    bad = invalid_movie_lines(lines).dropDuplicates(["file_name", "line_no"])
    odd = F.length(F.regexp_replace("line", '[^"]', "")) % 2 == 1
    bad = running_before(
        bad.withColumn("odd", odd),
        ["file_name"],
        "line_no",
        BLOCK_LINES,
        sums={"bad_before": F.lit(1), "odd_before": F.col("odd").cast("int")},
        latest={"open": F.when(F.col("odd"), F.col("line_no"))},
    )
    bad = materialize(bad, "invalid_lines")

    # Two neighbouring odd lines with nothing but invalid lines between them.
    turns = bad.where("odd")
    starts = turns.select("file_name", F.col("line_no").alias("open"), F.col("bad_before").alias("start_rank"), F.col("odd_before").alias("place"))
    runs = (
        turns.join(starts, ["file_name", "open"])
        .where("line_no - open = bad_before - start_rank")
        .select("file_name", F.col("open").alias("first_line_no"), F.col("line_no").alias("last_line_no"), "place")
    )
    owners = F.explode(F.array_compact(F.array(F.when(F.col("odd"), F.col("line_no")), F.col("open")))).alias("first_line_no")
    pieces = bad.select("file_name", "line_no", "line", owners).join(runs, ["file_name", "first_line_no"]).where("line_no <= last_line_no")
    in_order = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    joined = pieces.groupBy("file_name", "first_line_no", "last_line_no", "place").agg(F.array_join(in_order["line"], "\n").alias("line"))
    whole = materialize(parse_movie_lines(joined).where("valid").drop("valid", "line"), "joined_records")

    # In a chain of records that each begin at the last one's end, every other one is taken.
    chained = running_before(whole.select("file_name", "place"), ["file_name"], "place", BLOCK_LINES, sums={"rank": F.lit(1)})
    chained = chained.withColumn("chain", F.col("place") - F.col("rank"))
    heads = chained.groupBy("file_name", "chain").agg(F.min("place").alias("head"))
    taken = chained.join(heads, ["file_name", "chain"]).where("(place - head) % 2 = 0").select("file_name", "place")
    found = materialize(whole.join(taken, ["file_name", "place"]).select("file_name", "first_line_no", "last_line_no", *MOVIE_COLUMNS), "recovered_records")

    used = found.select("file_name", F.explode(F.sequence("first_line_no", "last_line_no")).alias("line_no"))
    bad.join(used, ["file_name", "line_no"], "left_anti").select(*QUARANTINE_COLUMNS).write.mode("errorifexists").parquet(quarantine)
    return found


def catalogue_history(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of each movie's record, from the catalogue through each delivered change.

    Shows what a delivery overwrote, and which columns.  A record equal to the
    one before it makes no version, a return to earlier values does.  The
    records of a movie are compared within blocks of a file; the last record
    of each block is handed on to the next.
    """
    base = catalogue_one_row_per_movie(movies).select(F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), "*")
    # The catalogue's own row comes first: its part is the empty text.
    part = F.coalesce(F.concat(F.lit("/"), "file_name"), F.lit("")).alias("part")
    block = F.coalesce(F.floor(F.col("line_no") / BLOCK_LINES), F.lit(0)).alias("block")
    records = base.unionByName(typed_movie_records(lines)).select("*", part, block, F.struct(*MOVIE_COLUMNS[1:]).alias("record"))
    keys = ["movie_id", "part", "block"]
    blocks = Window.partitionBy("movie_id").orderBy("part", "block")

    last = records.groupBy(*keys).agg(F.max(F.struct("line_no", "record"))["record"].alias("last"))
    handed = last.select(*keys, F.lag("last").over(blocks).alias("handed"))
    inside = records.withColumn("previous", F.lag("record").over(Window.partitionBy(*keys).orderBy("line_no"))).join(handed, keys)
    previous = F.coalesce("previous", "handed")
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"previous.{c}")), F.lit(c)) for c in MOVIE_COLUMNS[1:]]
    changed = F.when(F.col("previous").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    versions = inside.withColumn("previous", previous).withColumn("changed", changed).where("previous is null or size(changed) > 0")
    versions = materialize(versions.drop("record", "previous", "handed"), "catalogue_versions")

    counts = versions.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    earlier = F.coalesce(F.sum("n").over(blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select(*keys, earlier.alias("earlier"), F.sum("n").over(Window.partitionBy("movie_id")).alias("total"))
    version = (F.col("earlier") + F.row_number().over(Window.partitionBy(*keys).orderBy("line_no"))).cast("int")
    numbered = versions.join(counts, keys).withColumn("version", version)
    return numbered.select(
        "movie_id", "version", "file_name", "line_no", *MOVIE_COLUMNS[1:], "changed", (F.col("version") == F.col("total")).alias("is_current")
    )


def take_in_ratings(spark: SparkSession, ratings: DataFrame, lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Write ``ratings`` and the valid delivered lines as a new table at ``target``.

    The table also names each row's ``file_name``, so a file that it already
    holds is not taken in again.  Invalid lines go to ``quarantine``.
    """
    known = ratings if "file_name" in ratings.columns else ratings.withColumn("file_name", F.lit(None).cast("string"))
    parsed = parse_rating_lines(lines)
    new = parsed.where("valid").join(known.select("file_name").distinct(), "file_name", "left_anti")
    columns = [*RATING_COLUMNS, "file_name"]
    known.select(*columns).unionByName(new.select(*columns)).write.mode("errorifexists").parquet(target)
    parsed.where("not valid").select(*QUARANTINE_COLUMNS).write.mode("errorifexists").parquet(quarantine)
    return spark.read.parquet(target)


def delivery_genre_impact(
    spark: SparkSession,
    movies: DataFrame,
    movie_genres: DataFrame,
    ratings: DataFrame,
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    target: str,
) -> DataFrame:
    """Take a delivery into the tables and report how each genre's ratings and top reviewer change.

    The new ``catalogue`` and ``ratings`` are written below ``target``, as are the
    invalid lines.  Rows from before are marked, so one pass per movie and one
    per user each give both states.
    """
    catalogue = catalogue_upsert(spark, movies, movie_lines, f"{target}/catalogue", f"{target}/invalid_movie_lines")
    taken = take_in_ratings(spark, ratings, rating_lines, f"{target}/ratings", f"{target}/invalid_rating_lines")
    if "file_name" in ratings.columns:
        before = ratings.select("file_name").distinct().withColumn("old", F.lit(True))
        old = F.coalesce("old", F.col("file_name").isNull())
        rows = taken.join(before, "file_name", "left").withColumn("old", old)
    else:
        rows = taken.withColumn("old", F.col("file_name").isNull())
    links = genre_links(movie_genres)
    states = ("before", "after")
    rating = {"before": F.when(F.col("old"), F.col("rating")), "after": F.col("rating")}
    means = rows.where("movie_id is not null").groupBy("movie_id").agg(*[F.avg(rating[s]).alias(f"mean_{s}") for s in states])
    summary = means.join(links, "movie_id").groupBy("genre").agg(
        *[F.nullif(F.count(f"mean_{s}"), F.lit(0)).alias(f"num_movies_{s}") for s in states],
        *[F.avg(f"mean_{s}").alias(f"avg_rating_{s}") for s in states],
    )

    listed = links.join(catalogue_ids(catalogue), "movie_id").join(catalogue_ids(movies).withColumn("listed", F.lit(True)), "movie_id", "left")
    counted = with_links(rows.select("movie_id", "user_id", "old"), materialize(listed, "listed_links"))
    # Dealt by user before counting: a task then holds a few genres for each of its users.
    counted = counted.select("genre", "user_id", (F.col("old") & F.col("listed")).alias("old")).repartition("user_id").groupBy("genre", "user_id")
    counted = counted.agg(F.count_if("old").alias("before"), F.count(F.lit(1)).alias("after"))
    top = lambda s: F.min(F.when(F.col(s) > 0, F.struct((-F.col(s)).alias("n"), "user_id"))).alias(s)
    tops = counted.groupBy("genre").agg(*map(top, states))
    tops = tops.select(
        "genre", *[F.col(f"{s}.user_id").alias(f"top_user_id_{s}") for s in states], *[(-F.col(f"{s}.n")).alias(f"top_num_ratings_{s}") for s in states]
    )
    order = [f"{c}_{s}" for c in ("num_movies", "avg_rating", "top_user_id", "top_num_ratings") for s in states]
    return summary.join(tops, "genre", "full").where("num_movies_after is not null or top_user_id_after is not null").select("genre", *order)
