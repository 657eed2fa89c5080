"""Walks over numbered pages without gathering a key's pages into one task.

A crawler walks pages 1, 2, … of a search or of an application's comments
and stops at the first page that is missing or that ends the walk.  Over
captured pages that is: page ``p`` of a key is reached when every page
``1..p`` was captured and no page before ``p`` ended the walk.  Running
totals over earlier pages (links before a result page, comments accepted
before a comment page) come with it.

Pages are cut into blocks of ``BLOCK`` consecutive numbers.  A window per
(key, block) gives, for each page, the sum over earlier pages of its block,
whether its block is captured without a gap up to it and whether an earlier
page of the block ended the walk.  The block totals (pages, sum, ends) of a
key then get a running window of their own, one row per block, and one
join on (key, block) brings the two together.  No window or shuffle
partition ever holds more than ``BLOCK`` page rows, or one row per block,
of a single key, so a key holding a large share of all pages does not end
up in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Page numbers per block.
BLOCK = 1024


def walk_pages(
    pages: DataFrame, keys: list[str], ends_walk: F.Column, value: F.Column, before_col: str,
    page: str = "page_no", carry: tuple[str, ...] = (),
) -> DataFrame:
    """Narrow page rows with the walk applied.

    ``pages`` has one row per (keys, page) with page >= 1.  ``ends_walk``
    is true for a page after which the walk does not go on (the page
    itself is still reached); ``value`` is summed over earlier pages into
    ``before_col``.  Returns (keys, page, carry, ends, reached, before_col),
    one row per input page; ``carry`` names columns passed through (they
    are shuffled once, with the page rows).
    """
    size = BLOCK
    narrow = pages.select(
        *keys, page, *carry,
        F.coalesce(ends_walk, F.lit(False)).alias("_ends"),
        F.coalesce(value, F.lit(0)).cast("long").alias("_v"),
    ).withColumn("_blk", F.floor((F.col(page) - 1) / F.lit(size)).cast("long"))

    # Inside a block: earlier pages' sum, no gap from the block's first page
    # up to this one, and whether an earlier page ended the walk.
    order = Window.partitionBy(*keys, "_blk").orderBy(page)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    first_in_block = F.col("_blk") * size + 1
    within = narrow.withColumns({
        "_in": F.coalesce(F.sum("_v").over(earlier), F.lit(0)),
        "_dense": F.row_number().over(order) == F.col(page) - first_in_block + 1,
        "_ended_in": F.coalesce(F.max("_ends").over(earlier), F.lit(False)),
    })

    # Across blocks: one row per block, running over the earlier blocks.
    # The totals come from the windowed rows, which are already partitioned
    # by (key, block), so the pages are shuffled once and read once.
    totals = within.groupBy(*keys, "_blk").agg(
        F.sum("_v").alias("_bt"),
        (F.count(F.lit(1)) == size).alias("_full"),
        F.max("_ends").alias("_has_end"),
    )
    blocks_order = Window.partitionBy(*keys).orderBy("_blk")
    before = blocks_order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = totals.select(
        *keys, "_blk",
        F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_bb"),
        # Every earlier block is present, full and without an end.
        ((F.row_number().over(blocks_order) == F.col("_blk") + 1)
         & F.coalesce(F.min(F.col("_full") & ~F.col("_has_end")).over(before), F.lit(True))).alias("_open"),
    )

    out = within.join(blocks, [*keys, "_blk"])
    reached = F.col("_open") & F.col("_dense") & ~F.col("_ended_in")
    return out.select(
        *keys, page, *carry,
        F.col("_ends").alias("ends"),
        reached.alias("reached"),
        (F.col("_bb") + F.col("_in")).alias(before_col),
    )
