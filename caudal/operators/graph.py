"""The customer-product-transaction graph and searches over it, as DataFrame joins.

Vertices and edges are DataFrames; searches are loops of joins whose lineage is cut with
checkpoints every round, so plans stay short and a lost executor recomputes one round at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.sources.lake import cut_lineage

APPROVED = "APPROVED"


def customer_vertex(c) -> F.Column:
    return F.concat(F.lit("C:"), F.col(c).cast("string"))


def product_vertex(c) -> F.Column:
    return F.concat(F.lit("P:"), F.col(c))


def transaction_vertex(system, txn) -> F.Column:
    return F.concat(F.lit("T:"), F.col(system), F.lit(":"), F.col(txn))


def vertices(silver: DataFrame) -> DataFrame:
    customers = (silver.filter(F.col("global_customer_id").isNotNull())
                       .select(customer_vertex("global_customer_id").alias("vertex_id"), F.lit("customer").alias("kind")))
    products = (silver.filter(F.col("product_id").isNotNull())
                      .select(product_vertex("product_id").alias("vertex_id"), F.lit("product").alias("kind")))
    txns = silver.select(transaction_vertex("source_system", "source_transaction_id").alias("vertex_id"),
                         F.lit("transaction").alias("kind"))
    return customers.unionByName(products).distinct().unionByName(txns.distinct())


def holdings(silver: DataFrame) -> DataFrame:
    """(customer, product, approved rows) for every pair with an approved transaction."""
    return (silver.filter((F.col("status") == APPROVED) & F.col("global_customer_id").isNotNull()
                          & F.col("product_id").isNotNull())
                  .groupBy("global_customer_id", "product_id")
                  .agg(F.count(F.lit(1)).alias("weight")))


def edges(silver: DataFrame) -> DataFrame:
    t = transaction_vertex("source_system", "source_transaction_id")
    made = (silver.filter(F.col("global_customer_id").isNotNull())
                  .select(customer_vertex("global_customer_id").alias("src"), t.alias("dst"),
                          F.lit("made").alias("rel"), F.lit(1).cast("long").alias("weight")))
    of = (silver.filter(F.col("product_id").isNotNull())
                .select(t.alias("src"), product_vertex("product_id").alias("dst"),
                        F.lit("of").alias("rel"), F.lit(1).cast("long").alias("weight")))
    holds = holdings(silver).select(customer_vertex("global_customer_id").alias("src"),
                                    product_vertex("product_id").alias("dst"),
                                    F.lit("holds").alias("rel"), "weight")
    return made.unionByName(of).unionByName(holds)


def shared_product_network(holds: DataFrame, max_degree: int = 1000) -> DataFrame:
    """Pairs of customers sharing non-hub products.

    A product held by more than ``max_degree`` customers is a hub and is skipped, which
    bounds the pairs any one product can produce to max_degree squared."""
    pairs = holds.select("global_customer_id", "product_id").distinct()
    degree = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("deg"))
    kept = pairs.join(degree.filter(F.col("deg") <= max_degree).select("product_id"), "product_id", "left_semi")
    a = kept.select(F.col("product_id"), F.col("global_customer_id").alias("customer_a"))
    b = kept.select(F.col("product_id"), F.col("global_customer_id").alias("customer_b"))
    return (a.join(b, "product_id").filter(F.col("customer_a") < F.col("customer_b"))
             .groupBy("customer_a", "customer_b").agg(F.count(F.lit(1)).alias("shared_products")))


def product_co_purchase(holds: DataFrame) -> DataFrame:
    """Pairs of products held by a common customer, with overlap and Jaccard similarity.

    Pairs are formed within each customer's distinct products, so a customer with many
    transactions adds no more pairs than its product breadth allows."""
    pairs = holds.select("global_customer_id", "product_id").distinct()
    degree = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a = pairs.select("global_customer_id", F.col("product_id").alias("product_a"))
    b = pairs.select("global_customer_id", F.col("product_id").alias("product_b"))
    both = (a.join(b, "global_customer_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers_both")))
    da = degree.select(F.col("product_id").alias("product_a"), F.col("n").alias("customers_a"))
    db = degree.select(F.col("product_id").alias("product_b"), F.col("n").alias("customers_b"))
    out = both.join(da, "product_a").join(db, "product_b")
    return out.select("product_a", "product_b", "customers_both", "customers_a", "customers_b",
                      (F.col("customers_both") / (F.col("customers_a") + F.col("customers_b")
                                                  - F.col("customers_both"))).alias("jaccard"))


def default_seed(silver: DataFrame):
    """The customer with the most approved rows (ties: smallest id); None when none."""
    top = (silver.filter((F.col("status") == APPROVED) & F.col("global_customer_id").isNotNull())
                 .groupBy("global_customer_id").agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.col("n").desc(), F.col("global_customer_id").asc()).limit(1).collect())
    return top[0]["global_customer_id"] if top else None


def hops(holds: DataFrame, seeds: list[int], max_hops: int = 4) -> DataFrame:
    """Vertices within ``max_hops`` of any seed over undirected holds edges, with their
    shortest hop distance (breadth-first, one join per hop)."""
    spark = holds.sparkSession
    und = holds.select(customer_vertex("global_customer_id").alias("a"), product_vertex("product_id").alias("b"))
    adjacency = und.unionByName(und.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    adjacency = cut_lineage(adjacency)
    seed_df = spark.createDataFrame([(f"C:{s}",) for s in seeds], "vertex_id string").distinct()
    visited = cut_lineage(seed_df.withColumn("hops", F.lit(0)))
    for step in range(1, max_hops + 1):
        frontier = visited.filter(F.col("hops") == step - 1).select("vertex_id")
        reached = (frontier.join(adjacency, frontier["vertex_id"] == adjacency["a"])
                           .select(F.col("b").alias("vertex_id")).distinct()
                           .join(visited.select("vertex_id"), "vertex_id", "left_anti"))
        grown = cut_lineage(visited.unionByName(reached.withColumn("hops", F.lit(step))))
        if grown.filter(F.col("hops") == step).isEmpty():
            break
        visited = grown
    kind = F.when(F.col("vertex_id").startswith("C:"), "customer").when(
        F.col("vertex_id").startswith("P:"), "product").otherwise("transaction")
    return visited.select("vertex_id", kind.alias("kind"), F.col("hops").cast("int"))


# ---- connected components -------------------------------------------------------------

def _neighbourhood_min(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest member id) of every vertex of an undirected graph given
    as (u, v) pairs, by alternating large-star and small-star rounds.

    Each round is two aggregations and joins; rounds go on until no edge changes. Their
    number grows with the log of the graph size, and no vertex's neighbourhood is ever
    gathered in one place."""
    e = edges.select("u", "v").filter(F.col("u") != F.col("v"))
    e = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    e = cut_lineage(e)
    previous = None
    while True:
        # Large star: link every larger neighbour of u to the smallest of u's neighbourhood.
        m = _neighbourhood_min(e).withColumn("m", F.least("m", "u"))
        large = (e.join(m, "u").filter(F.col("v") > F.col("u"))
                  .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = large.unionByName(large.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
        # Small star: link u and its smaller neighbours to the smallest of them.
        smaller = large.filter(F.col("v") <= F.col("u"))
        m2 = smaller.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        small = (smaller.join(m2, "u").select(F.col("v").alias("u"), "m")
                        .unionByName(m2.select("u", "m"))
                        .filter(F.col("u") != F.col("m"))
                        .select("u", F.col("m").alias("v")))
        e_next = small.unionByName(small.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
        e_next = cut_lineage(e_next)
        signature = e_next.agg(F.count(F.lit(1)).alias("n"),
                               F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
        if previous is not None and tuple(signature) == previous:
            e = e_next
            break
        previous = tuple(signature)
        e = e_next
    return _neighbourhood_min(e).select(F.col("u").alias("vertex"), F.least("m", "u").alias("component"))
