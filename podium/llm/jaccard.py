"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two sets whose Jaccard similarity is at least t share a token among the first
n - ceil(t n) + 1 tokens of each, whatever order the tokens are put in. One
order alone lets many strangers through, so candidates have to pass several:

1. By hash. The first quarter of each set has to hold a fair number of tokens
   that other documents have too. This drops most documents, which resemble no
   other, before their full sets are moved.
2. Rarest token first. Documents that share a token here become candidates;
   passages common to many documents come last in this order.
3. By hash, ascending and descending. Each candidate pair has to share a token
   at the start of both orders before its full sets are compared.

Documents with equal sets are one node throughout. Within a group of candidates
each member is first compared with one pivot; other pairs are formed only
between members that the links found so far leave apart. So a family of a
thousand near copies costs thousands of comparisons, not half a million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.text import ascii_lower, let, stage, window_hashes, words

WIDTH = 5
PERCENT = 80


def shingles(text: Column, width: int = WIDTH) -> Column:
    """Sorted distinct hashes of all runs of `width` words; all words as one run if there are fewer."""

    def of(tokens: Column) -> Column:
        whole = F.when(F.size(tokens) > 0, F.array(F.xxhash64(tokens))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(tokens) < width, whole).otherwise(
            F.sort_array(F.array_distinct(window_hashes(tokens, width)))
        )

    return let(words(ascii_lower(F.coalesce(text, F.lit("")))), of)


def spare(n: Column, percent: int) -> Column:
    """How many tokens of a set of n may be missing from a set that is similar enough."""
    return n - F.ceil(n * percent / 100).cast("int")


def similar(common: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * common >= percent * (n + m - common)


def with_company(sets: DataFrame, percent: int) -> DataFrame:
    """The doc_ids whose first tokens by hash are shared often enough for a similar document to exist.

    sets has doc_id, n and first: the first spare(n) + 1 + n / 20 tokens. Of
    these a similar document has 1 + n / 20 at least among its own.
    """
    tokens = sets.where("n > 0").select("doc_id", "n", F.explode("first").alias("token"))
    shared = tokens.groupBy("token").count().where("count > 1").select("token")
    found = tokens.join(shared, "token").groupBy("doc_id", "n").count()
    return found.where("count > floor(n / 20)").select(F.col("doc_id").alias("id")).distinct()


def compare(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough. nodes has node and tokens."""

    def start(side: str) -> Column:
        return F.slice(f"{side}_tokens", 1, spare(F.size(f"{side}_tokens"), percent) + 1)

    def end(side: str) -> Column:
        many = spare(F.size(f"{side}_tokens"), percent) + 1
        return F.slice(f"{side}_tokens", -many, many)

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("tokens").alias(f"{name}_tokens"))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.where(F.arrays_overlap(start("a"), start("b")) & F.arrays_overlap(end("a"), end("b")))
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return both.where(similar(common, F.size("a_tokens"), F.size("b_tokens"), percent)).select("a", "b")


def candidates(nodes: DataFrame, percent: int) -> DataFrame:
    """(token, node, n, at, alone) for the rarest tokens of each node, those that other nodes have too.

    at is the token's place in the node's order, from 0, and alone the number of
    tokens that no other node has; these come first in the order.
    """
    tokens = nodes.select("node", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    shared = tokens.join(counts, "token").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared")
    )
    shared = shared.withColumn("alone", F.col("n") - F.size("shared"))
    prefix = F.slice("shared", 1, F.greatest(spare(F.col("n"), percent) + 1 - F.col("alone"), F.lit(0)))
    placed = shared.select("node", "n", "alone", F.posexplode(prefix).alias("after", "in_order"))
    return placed.select("in_order.token", "node", "n", (F.col("after") + F.col("alone")).alias("at"), "alone")


def may_match(percent: int) -> Column:
    """Whether two sets (n tokens, m tokens) can be similar if this token, at places at and bt, is their first in common."""
    left = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("bt"))
    return (100 + percent) * left >= percent * (F.col("n") + F.col("m"))


def links_between(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, root) for every node with a similar one. nodes has node and tokens, each node once."""
    groups = stage(candidates(nodes, percent), "candidates")
    # The member with the fewest tokens of its own is most likely what the others were copied from.
    pivots = groups.groupBy("token").agg(F.min(F.struct("alone", "node", "n", "at")).alias("pivot"))
    pairs = groups.join(pivots, "token").select(
        F.col("node").alias("a"), F.col("pivot.node").alias("b"), "n", "at", F.col("pivot.n").alias("m"), F.col("pivot.at").alias("bt")
    )
    pairs = pairs.where("a != b").where(may_match(percent)).select("a", "b").distinct()
    links = stage(compare(pairs, nodes, percent), "links")

    known = connected_components(links)
    placed = groups.join(known, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = stage(placed, "placed")
    main = placed.groupBy("token", "root").count().groupBy("token").agg(
        F.max(F.struct("count", "root")).alias("main"), F.count("*").alias("roots")
    )
    main = main.where("roots > 1").select("token", F.col("main.root").alias("main"))
    apart = placed.join(main, "token")
    outside = apart.where("root != main").select(
        "token", F.col("node").alias("b"), F.col("n").alias("m"), F.col("at").alias("bt"), F.col("root").alias("other")
    )
    rest = apart.join(outside, "token").where("root != other").where(may_match(percent))
    rest = rest.where((F.col("root") == F.col("main")) | (F.col("node") < F.col("b")))
    rest = rest.select(F.col("node").alias("a"), "b").distinct()
    return connected_components(links.union(compare(rest, nodes, percent)))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per row of docs; see families."""
    return families(docs, percent, width).select("doc_id", "n_shingles", "component_id")


def families(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """(doc_id, text_hash, n_shingles, root, component_id), one row per row of docs.

    root names the component, also one whose doc_ids are all null; it is null for texts without words.

    component_id is the smallest doc_id that can be reached over links, where two
    documents link if their shingle sets have a Jaccard similarity of at least
    percent. Null and blank texts have no shingles and are linked with nothing.
    Repeated rows are linked with each other; a null doc_id takes part and is
    never the smallest while its component has another.
    """
    tokens = shingles(F.col("text"), width)

    def signed(t: Column) -> Column:
        n = F.size(t)
        first = F.slice(t, 1, spare(n, percent) + 1 + F.floor(n / 20).cast("int"))
        # 48 bits take less room; tokens that become equal only let more documents through this first filter.
        first = F.transform(first, lambda token: F.shiftright(token, 16))
        return F.struct(n.alias("n"), F.xxhash64(t).alias("set"), first.alias("first"))

    text_hash = F.xxhash64("text").alias("text_hash")
    sets = stage(docs.select("doc_id", text_hash, let(tokens, signed).alias("s")).select("doc_id", "text_hash", "s.*"), "sets")
    classes = sets.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("least"))
    # One document speaks for all with the same set, so their texts aren't grouped.
    kept = classes.join(with_company(sets, percent), F.col("least").eqNullSafe(F.col("id")), "left_semi")
    near = docs.select("doc_id", "text").join(kept, F.col("doc_id").eqNullSafe(F.col("least")))
    # Short numbers take less room than hashes in all that follows; staged, they stay as they are.
    nodes = stage(near.select(F.monotonically_increasing_id().alias("node"), "set", tokens.alias("tokens")), "nodes")
    # Other texts under the same doc_id are left out.
    nodes = nodes.where(F.xxhash64("tokens") == F.col("set"))
    roots = links_between(nodes.drop("set"), percent).join(nodes.drop("tokens"), "node")
    linked = roots.select("set", F.col("root").cast("string").alias("root")).distinct()
    own = F.concat(F.lit("set "), F.col("set"))
    placed = stage(classes.join(linked, "set", "left").withColumn("root", F.coalesce("root", own)), "classes")
    components = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    by_set = placed.join(components, "root").select("set", "root", "component_id")
    return sets.join(by_set, "set", "left").select(
        "doc_id",
        "text_hash",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("root")).alias("root"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Repeated rows leave one row, and a group whose doc_ids are all null leaves
    one of them; documents without words all stay.
    """
    found = families(docs).groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "copies")).alias("least")
    chosen = found.where("root IS NOT NULL").groupBy("root").agg(least).select("least.doc_id", "least.text_hash", "least.copies")
    kept = chosen.union(found.where("root IS NULL").select("doc_id", "text_hash", F.lit(1).cast("long")))
    kept = stage(kept.toDF("id", "text_hash", "copies"), "kept")

    def rows(of: DataFrame) -> DataFrame:
        same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash"))
        return docs.join(of, same, "left_semi")

    repeated = kept.where("copies > 1")
    if repeated.isEmpty():
        return rows(kept)
    return rows(kept.where("copies = 1")).union(rows(repeated).dropDuplicates(["doc_id", "text"]))


def document_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its shingle set and the smallest document of its near-duplicate family."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
