"""Products a user hasn't opened yet, learned from what all users open in their sessions.

Products that often share sessions with those a user opened are the candidates.
A matrix factorisation of who opened what then ranks them: it gives every user
and product a short vector, and a user is likely to open the products whose
vectors point the same way. So no user is ever compared with all products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.operators import products as P
from sessionflow.sources.tables import shared_dir

PRODUCT = ("category", "product")

#: Products listed beside each product, candidates ranked for each user, and products recommended.
NEIGHBOURS, CANDIDATES, TOP = 50, 200, 10

#: Products opened by the users of a block, which get the lists of related products together.
BLOCK_RATINGS = 50_000

#: Hash buckets within which rows are numbered.
_BUCKETS = 1024


def numbered(rows: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """The distinct values of ``columns`` with a number each, from 0 without gaps.

    Values are numbered within hash buckets, and the sizes of the buckets tell
    where each begins, so no task sorts all of them.
    """
    found = rows.select(*columns).distinct().withColumn("_sf_bucket", F.pmod(F.xxhash64(*columns), F.lit(_BUCKETS)))
    sizes = found.groupBy("_sf_bucket").count()
    begins = F.sum("count").over(Window.orderBy("_sf_bucket")) - F.col("count")  # over _BUCKETS rows at most
    within = F.row_number().over(Window.partitionBy("_sf_bucket").orderBy(*columns))
    placed = found.withColumn("_sf_at", within).join(sizes.select("_sf_bucket", begins.alias("_sf_begin")), "_sf_bucket")
    return placed.select(*columns, (F.col("_sf_begin") + F.col("_sf_at") - 1).cast("int").alias(name))


def opened_products(session_products: DataFrame) -> DataFrame:
    """``user_id, category, product, sessions``: in how many of a user's sessions each product occurs."""
    return session_products.groupBy("user_id", *PRODUCT).agg(F.count(F.lit(1)).alias("sessions"))


def related_products(session_products: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``category, product, other, likeness`` of the products that most often share sessions with each product.

    Likeness is the number of shared sessions over the root of the product of
    both products' sessions, so that a product in every session isn't related to all.
    """
    pairs = P.co_session_pairs(session_products)
    both = F.explode(F.array(F.struct(F.col("product_a").alias("product"), F.col("product_b").alias("other")), F.struct(F.col("product_b").alias("product"), F.col("product_a").alias("other"))))
    sizes = session_products.groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("_sf_n"))
    other = sizes.select("category", F.col("product").alias("other"), F.col("_sf_n").alias("_sf_m"))
    linked = pairs.select("category", "sessions", both.alias("x")).select("category", "x.*", "sessions").join(sizes, [*PRODUCT]).join(other, ["category", "other"])
    linked = linked.select(*PRODUCT, "other", (F.col("sessions") / F.sqrt(F.col("_sf_n") * F.col("_sf_m"))).alias("likeness"))
    place = F.row_number().over(Window.partitionBy(*PRODUCT).orderBy(F.desc("likeness"), "other"))
    return linked.withColumn("_sf_place", place).where(F.col("_sf_place") <= neighbours).drop("_sf_place")


def _neighbour_lists(related: DataFrame, items: DataFrame) -> DataFrame:
    """``_sf_i, _sf_others, _sf_likeness``: each product's related products in one row, by number."""
    other = items.select("category", F.col("product").alias("other"), F.col("_sf_i").alias("_sf_o"))
    linked = related.join(items, [*PRODUCT]).join(other, ["category", "other"])
    lists = linked.groupBy("_sf_i").agg(F.collect_list(F.struct("_sf_o", "likeness")).alias("_sf_list"))
    return lists.select("_sf_i", F.col("_sf_list._sf_o").alias("_sf_others"), F.col("_sf_list.likeness").alias("_sf_likeness"))


def _near_products(ratings: DataFrame, lists: DataFrame, blocks: int) -> DataFrame:
    """``_sf_b, _sf_u, _sf_i, _sf_near``: what each user hasn't opened of the products related to those they have.

    A list is sent once to each block of users (``_sf_b``) that opened its
    product, and is unfolded there, so no row for a user and a related product
    is ever shuffled.
    """
    sent = ratings.select("_sf_b", "_sf_i").distinct().join(lists, "_sf_i")
    met = ratings.select("_sf_b", "_sf_u", "_sf_i").unionByName(sent, allowMissingColumns=True).repartition(2 * blocks, "_sf_b")
    product = Window.partitionBy("_sf_b", "_sf_i")
    pairs = met.withColumns({c: F.first(c, True).over(product) for c in ("_sf_others", "_sf_likeness")}).where("_sf_u is not null")
    # The product itself comes first, without a likeness, to tell what is open already.
    others = F.concat(F.array("_sf_i"), F.coalesce("_sf_others", F.array().cast("array<int>")))
    likeness = F.concat(F.array(F.lit(None).cast("double")), F.coalesce("_sf_likeness", F.array().cast("array<double>")))
    each = pairs.select("_sf_b", "_sf_u", F.inline(F.arrays_zip(others.alias("o"), likeness.alias("l"))).alias("_sf_o", "_sf_l"))
    summed = each.groupBy("_sf_b", "_sf_u", F.col("_sf_o").alias("_sf_i")).agg(
        F.sum("_sf_l").alias("_sf_near"), F.max(F.col("_sf_l").isNull()).alias("_sf_opened")
    )
    return summed.where("not _sf_opened").drop("_sf_opened")


def recommend_products(
    session_products: DataFrame,
    top: int = TOP,
    candidates: int = CANDIDATES,
    rank: int = 8,
    iterations: int = 10,
    regularization: float = 0.3,
    confidence: float = 10.0,
    seed: int = 7,
    block_ratings: int = BLOCK_RATINGS,
) -> DataFrame:
    """``user_id, place, category, product, score``: up to ``top`` products for each user, best first.

    ``session_products`` has the distinct products of each session. A user gets
    no product that occurs in one of their own sessions, and no row at all if
    nothing shares a session with those. ``rank`` is the length of the vectors,
    and ``confidence`` says how much a further session with a product adds to
    the certainty that the user wants it. Users are dealt into blocks with about
    ``block_ratings`` opened products each.
    """
    from pyspark.ml.recommendation import ALS

    shared_dir(session_products.sparkSession)
    opened = opened_products(session_products).checkpoint()
    users, items = (numbered(opened, keys, name).checkpoint() for keys, name in ((["user_id"], "_sf_u"), (PRODUCT, "_sf_i")))
    ratings = opened.join(users, "user_id").join(items, [*PRODUCT])
    ratings = ratings.select("_sf_u", "_sf_i", F.col("sessions").cast("float").alias("sessions")).checkpoint()
    als = ALS(
        userCol="_sf_u", itemCol="_sf_i", ratingCol="sessions", implicitPrefs=True,
        rank=rank, maxIter=iterations, regParam=regularization, alpha=confidence, seed=seed,
    )
    model = als.fit(ratings)

    blocks = ratings.count() // block_ratings + 1
    block = F.pmod("_sf_u", F.lit(blocks)).alias("_sf_b")
    near = _near_products(ratings.select("*", block), _neighbour_lists(related_products(session_products), items), blocks)
    best = F.row_number().over(Window.partitionBy("_sf_b", "_sf_u").orderBy(F.desc("_sf_near"), "_sf_i"))
    chosen = near.withColumn("_sf_place", best).where(F.col("_sf_place") <= candidates)

    vectors = [f.select(F.col("id").alias(i), F.col("features").alias(v)) for f, i, v in ((model.userFactors, "_sf_u", "_sf_uv"), (model.itemFactors, "_sf_i", "_sf_iv"))]
    dot = F.aggregate(F.zip_with("_sf_uv", "_sf_iv", lambda a, b: (a * b).cast("double")), F.lit(0.0), lambda a, x: a + x)
    by_user = chosen.groupBy("_sf_b", "_sf_u").agg(F.collect_list("_sf_i").alias("_sf_chosen")).join(vectors[0], "_sf_u")
    scored = by_user.select("_sf_u", "_sf_uv", F.explode("_sf_chosen").alias("_sf_i")).join(vectors[1], "_sf_i").select("_sf_u", "_sf_i", dot.alias("score"))
    place = F.row_number().over(Window.partitionBy("_sf_u").orderBy(F.desc("score"), "_sf_i"))
    ranked = scored.withColumn("place", place).where(F.col("place") <= top)
    return ranked.join(users, "_sf_u").join(items, "_sf_i").select("user_id", "place", *PRODUCT, "score")
