"""Item relationships: bought together, shared buyers, repeat buying, near-identical names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.graph import min_label_components
from orderlens.operators.ranking import top_n_per_group
from orderlens.plans.normalize import Normalized
from orderlens.plans.reference_sql import with_tables


def _catalogue_pairs(t: Normalized, group_col: str) -> DataFrame:
    """Distinct (group, item) for catalogue items, where the group is a bill or a member."""
    return (
        t.lines.join(t.items.select("menu_id"), "menu_id", "left_semi")
        .select(group_col, "menu_id")
        .distinct()
    )


def _pairs_within(held: DataFrame, group_col: str) -> DataFrame:
    """Counts of unordered item pairs ``item_a < item_b`` held by the same group.

    A group holding ``d`` distinct items yields ``d*(d-1)/2`` pairs; distinct items are
    bounded by the catalogue, and the pair counts combine on the map side before the shuffle.
    """
    a = held.select(F.col(group_col).alias("_g"), F.col("menu_id").alias("item_a"))
    b = held.select(F.col(group_col).alias("_g"), F.col("menu_id").alias("item_b"))
    return (
        a.join(b, "_g")
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )


def item_cooccurrence(t: Normalized) -> DataFrame:
    """Bills holding each pair of catalogue items together, with each item's own bill count."""
    held = _catalogue_pairs(t, "sales_id")
    per_item = held.groupBy("menu_id").agg(F.count(F.lit(1)).alias("_bills"))
    pairs = _pairs_within(held, "sales_id")
    return (
        pairs.join(per_item.select(F.col("menu_id").alias("item_a"), F.col("_bills").alias("bills_a")), "item_a")
        .join(per_item.select(F.col("menu_id").alias("item_b"), F.col("_bills").alias("bills_b")), "item_b")
        .select("item_a", "item_b", F.col("n_shared").alias("n_bills"), "bills_a", "bills_b")
    )


def frequently_bought_together(cooccurrence: DataFrame, top: int = 5) -> DataFrame:
    """For each item, the ``top`` partners most often on the same bill, with confidence."""
    both = cooccurrence.select(
        F.col("item_a").alias("menu_id"), F.col("item_b").alias("partner_id"), "n_bills", F.col("bills_a").alias("_own")
    ).unionByName(
        cooccurrence.select(
            F.col("item_b").alias("menu_id"), F.col("item_a").alias("partner_id"), "n_bills", F.col("bills_b").alias("_own")
        )
    )
    ranked = top_n_per_group(both, ["menu_id"], [F.col("n_bills").desc(), F.col("partner_id").asc()], top)
    return ranked.select(
        "menu_id",
        "partner_id",
        F.col("rank").cast("int"),
        "n_bills",
        (F.col("n_bills") / F.col("_own")).alias("confidence"),
    )


def item_similarity_by_buyers(t: Normalized, top: int = 10) -> DataFrame:
    """For each item, the ``top`` items whose buyer sets overlap most by cosine."""
    held = _catalogue_pairs(t, "user_id")
    buyers = held.groupBy("menu_id").agg(F.count(F.lit(1)).alias("_buyers"))
    pairs = _pairs_within(held, "user_id")
    scored = (
        pairs.join(buyers.select(F.col("menu_id").alias("item_a"), F.col("_buyers").alias("_ba")), "item_a")
        .join(buyers.select(F.col("menu_id").alias("item_b"), F.col("_buyers").alias("_bb")), "item_b")
        .withColumn("similarity", F.col("n_shared") / F.sqrt(F.col("_ba").cast("double") * F.col("_bb")))
    )
    both = scored.select(
        F.col("item_a").alias("menu_id"), F.col("item_b").alias("other_id"), "n_shared", "similarity"
    ).unionByName(
        scored.select(F.col("item_b").alias("menu_id"), F.col("item_a").alias("other_id"), "n_shared", "similarity")
    )
    ranked = top_n_per_group(
        both.filter(F.col("similarity") > 0), ["menu_id"], [F.col("similarity").desc(), F.col("other_id").asc()], top
    )
    return ranked.select(
        "menu_id", "other_id", F.col("rank").cast("int"), F.col("n_shared").alias("shared_buyers"), "similarity"
    )


def repeat_purchase_rate(t: Normalized) -> DataFrame:
    """Per catalogue item: buyers, buyers on two or more bills, and their share.

    A buyer has two bills if the smallest and the largest bill number differ, so no set of bills is held.
    """
    per_buyer = (
        t.lines.join(t.items.select("menu_id"), "menu_id", "left_semi")
        .groupBy("menu_id", "user_id")
        .agg((F.min("sales_id") < F.max("sales_id")).alias("_again"))
    )
    return per_buyer.groupBy("menu_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if("_again").alias("repeat_buyers")
    ).withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def item_name_distances(items: DataFrame, max_distance: int = 20) -> DataFrame:
    """Pairs of different cleaned names in one category within ``max_distance`` of 100.

    distance = 100 * edits / longer length. Within the bound the lengths differ by at most
    ``max_distance`` percent of the longer one, so each name is joined only to names of the
    lengths that could qualify (an equi-join on category and length), and the edit distance
    is computed only for those candidates.
    """
    names = (
        items.select("menu_category", "menu_name")
        .filter(F.col("menu_category").isNotNull() & F.col("menu_name").isNotNull())
        .distinct()
        .withColumn("_len", F.length("menu_name"))
    )
    # For a name of length la, partners of length lb >= la qualify only when
    # (lb - la) * 100 <= max_distance * lb, that is lb <= la * 100 / (100 - max_distance).
    upper = F.floor(F.col("_len") * F.lit(100) / F.lit(100 - max_distance)).cast("int")
    shorter = names.select(
        "menu_category",
        F.col("menu_name").alias("_a"),
        F.col("_len").alias("_la"),
        F.explode(F.sequence(F.col("_len"), upper)).alias("_lb"),
    )
    longer = names.select("menu_category", F.col("menu_name").alias("_b"), F.col("_len").alias("_lb"))
    cand = shorter.join(longer, ["menu_category", "_lb"]).filter(
        (F.col("_la") < F.col("_lb")) | ((F.col("_la") == F.col("_lb")) & (F.col("_a") < F.col("_b")))
    )
    edits = F.levenshtein(F.col("_a"), F.col("_b"))
    longest = F.greatest(F.col("_la"), F.col("_lb"))
    scored = cand.withColumn("edits", edits.cast("int")).filter(
        (longest > 0) & (F.col("edits") * F.lit(100) <= F.lit(max_distance) * longest)
    )
    return scored.select(
        "menu_category",
        F.least("_a", "_b").alias("name_a"),
        F.greatest("_a", "_b").alias("name_b"),
        "edits",
        (F.lit(100.0) * F.col("edits") / longest).alias("distance"),
    )


def group_similar_items(items: DataFrame, distances: DataFrame, min_size: int = 5) -> DataFrame:
    """Families of near-identical names per category; families under ``min_size`` names are none.

    Names are nodes and close pairs are edges; each connected family is labelled with its
    smallest name in code point order.
    """
    def node_id(cat: F.Column, name: F.Column) -> F.Column:
        return F.concat(cat, F.lit("\u0001"), name)

    nodes = items.select("menu_category", "menu_name").filter(
        F.col("menu_category").isNotNull() & F.col("menu_name").isNotNull()
    ).distinct()
    labels = min_label_components(
        nodes.select(node_id(F.col("menu_category"), F.col("menu_name")).alias("id"), F.col("menu_name").alias("label")),
        distances.select(
            node_id(F.col("menu_category"), F.col("name_a")).alias("src"),
            node_id(F.col("menu_category"), F.col("name_b")).alias("dst"),
        ),
    )
    sized = labels.withColumn("_cat", F.substring_index("id", "\u0001", 1)).join(
        labels.withColumn("_cat", F.substring_index("id", "\u0001", 1))
        .groupBy("_cat", "label")
        .agg(F.count(F.lit(1)).alias("family_size")),
        ["_cat", "label"],
    )
    fam = sized.select(
        "id",
        F.col("family_size").cast("int"),
        F.when(F.col("family_size") >= min_size, F.col("label")).alias("family_name"),
    )
    return (
        items.withColumn("id", node_id(F.col("menu_category"), F.col("menu_name")))
        .join(fam, "id", "left")
        .select(
            "menu_id",
            "menu_category",
            "menu_name",
            "family_name",
            F.coalesce(F.col("family_size"), F.lit(1)).cast("int").alias("family_size"),
        )
    )


# Reference SQL (DuckDB).
_HELD = """, held AS (SELECT DISTINCT sales_id, menu_id FROM acc WHERE menu_id IN (SELECT menu_id FROM items)),
per AS (SELECT menu_id, count(*) AS bills FROM held GROUP BY 1),
co AS (SELECT a.menu_id AS item_a, b.menu_id AS item_b, count(*) AS n_bills
       FROM held a JOIN held b ON a.sales_id = b.sales_id AND a.menu_id < b.menu_id GROUP BY 1, 2)"""
ITEM_COOCCURRENCE_SQL = with_tables(
    ["items"],
    _HELD
    + """
SELECT co.item_a, co.item_b, co.n_bills, pa.bills AS bills_a, pb.bills AS bills_b
FROM co JOIN per pa ON pa.menu_id = co.item_a JOIN per pb ON pb.menu_id = co.item_b""",
)
FREQUENTLY_BOUGHT_TOGETHER_SQL = with_tables(
    ["items"],
    _HELD
    + """, both_ways AS (SELECT item_a AS menu_id, item_b AS partner_id, n_bills FROM co
                   UNION ALL SELECT item_b, item_a, n_bills FROM co),
r AS (SELECT w.*, CAST(row_number() OVER (PARTITION BY w.menu_id ORDER BY w.n_bills DESC, w.partner_id) AS INTEGER) AS rank,
             w.n_bills / p.bills AS confidence
      FROM both_ways w JOIN per p USING (menu_id))
SELECT menu_id, partner_id, rank, n_bills, confidence FROM r WHERE rank <= 5""",
)
ITEM_SIMILARITY_BY_BUYERS_SQL = with_tables(
    ["items"],
    """, held AS (SELECT DISTINCT user_id, menu_id FROM acc WHERE menu_id IN (SELECT menu_id FROM items)),
per AS (SELECT menu_id, count(*) AS buyers FROM held GROUP BY 1),
sh AS (SELECT a.menu_id, b.menu_id AS other_id, count(*) AS shared_buyers
       FROM held a JOIN held b ON a.user_id = b.user_id AND a.menu_id <> b.menu_id GROUP BY 1, 2),
r AS (SELECT sh.*, shared_buyers / sqrt(pa.buyers * pb.buyers) AS similarity
      FROM sh JOIN per pa ON pa.menu_id = sh.menu_id JOIN per pb ON pb.menu_id = sh.other_id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY menu_id ORDER BY similarity DESC, other_id) AS INTEGER) AS rank
      FROM r WHERE similarity > 0)
SELECT menu_id, other_id, rank, shared_buyers, similarity FROM k WHERE rank <= 10""",
)
REPEAT_PURCHASE_RATE_SQL = with_tables(
    ["items"],
    """, b AS (SELECT menu_id, user_id, count(DISTINCT sales_id) AS n FROM acc
           WHERE menu_id IN (SELECT menu_id FROM items) GROUP BY 1, 2)
SELECT menu_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM b GROUP BY 1""",
)
