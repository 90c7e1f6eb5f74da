"""Near-duplicate documents by HyperMinHash, confirmed on their full sets of shingles.

Documents with equal sets become one node. Nodes whose registers agree in a band share a bucket.
There, a collision-corrected estimate first rules out the pairs that cannot be alike, and only nodes
with a plausible partner have their text fetched for the exact check.

Buckets are searched in two passes. The first compares each member with its bucket's most central
one, which links a crowd of near copies at one comparison each. The second compares whatever the
first left in different components, so no pair that shares a bucket is skipped unless it is
connected already.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from wordprint.functions.arrays import lengths_to_offsets
from wordprint.llm import texts
from wordprint.llm.buckets import map_tiles, tiles, with_component_ids
from wordprint.llm.hyperminhash import (
    N_BUCKETS,
    compute_band_keys,
    estimate_jaccard,
    sketch_sets,
)
from wordprint.llm.tables import store
from wordprint.operators.components import connected_components
from wordprint.operators.skew import salted_join
from wordprint.sources.scratch import delete_materialized

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
# Bands are as long as they can be while a pair right at the threshold is missed this rarely.
FALSE_NEGATIVE_RATE = 1e-6
# A pair is checked exactly unless its estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5
# The shingles in one side of a tile, and what a node weighs beside its shingles.
SHINGLES_PER_BLOCK = 300_000
NODE_OVERHEAD_SHINGLES = 500


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept, text_hash)`` for each document.

    A document's set holds its distinct runs of ``shingle_words`` words, or the whole of a shorter
    text. Words are separated by ASCII white space, with A to Z in lower case. Two documents are
    linked if the Jaccard index of their sets reaches ``threshold``; a tie links. ``component_id``
    is the smallest id that links lead to, and the document of that id is ``kept``.

    A text that is null or has no words is linked with nothing. Rows that share an id are separate
    documents, which ``text_hash``, the ``xxhash64`` of the text, tells apart. A null id names a
    component only if that has no other. No documents give no rows. A text of any length is read
    whole, and other columns are ignored, whatever their names.
    """
    search = _Search.of(threshold, shingle_words)
    documents = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    fields = "n_shingles long, digest binary, registers binary"
    sketches = store(
        texts.with_text_features(documents, "text", search.sketch, fields).drop("text")
    )
    example = F.min(
        struct(isnull("doc_id"), "doc_id", "text_hash", "n_shingles", "registers")
    )
    nodes = store(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(count("*").alias("n_rows"), example.alias("example"))
        .select(
            monotonically_increasing_id().alias("node"), "digest", "n_rows", "example.*"
        )
    )

    edges = _find_verified_edges(documents, nodes, search, block_shingles)
    named = with_component_ids(nodes.withColumnRenamed("doc_id", "first_id"), edges)
    groups = store(named.select("digest", "n_rows", "component_id"))
    rows = sketches.drop("registers")
    wordless = rows.filter("n_shingles = 0").withColumn("component_id", col("doc_id"))
    return (
        salted_join(rows.filter("n_shingles > 0"), groups, ["digest"])
        .unionByName(wordless, allowMissingColumns=True)
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        .select("doc_id", "n_shingles", "component_id", "kept", "text_hash")
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the rows that ``near_duplicate_groups`` keeps, and of repeated rows just one."""
    groups = near_duplicate_groups(documents, **options)
    keepers = groups.filter("kept").select(_row_key(col("text_hash"))).distinct()
    rows = documents.select(_row_key(xxhash64("text")), struct("*").alias("row"))
    return rows.dropDuplicates(["key"]).join(keepers, "key").select("row.*")


def compute_shingle_sets(documents: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The sorted, distinct 64-bit hashes of each text's shingles."""
    words = texts.split_words(pc.ascii_lower(documents))
    n_words = texts.list_lengths(words)
    # Zeros fill a short text up to one shingle.
    n_missing = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
    hashes = texts.hash_strings(words.flatten())
    hashes = np.insert(hashes, np.repeat(n_words.cumsum(), n_missing), 0)
    shingles = texts.hash_windows(hashes, shingle_words)
    sets = []
    for start, length in zip(
        lengths_to_offsets(n_words + n_missing), n_words + n_missing
    ):
        own = np.sort(shingles[start : start + max(length - shingle_words + 1, 0)])
        sets.append(np.concatenate([own[:1], own[1:][own[1:] != own[:-1]]]))
    return sets


def _row_key(text_hash: Column) -> Column:
    """What repeated rows have in common; never null, so that a row without an id is found too."""
    return concat_ws(":", "doc_id", text_hash).alias("key")


def _find_verified_edges(
    documents: DataFrame, nodes: DataFrame, search: "_Search", block: int
) -> DataFrame:
    """Return ``(src, dst)`` for confirmed links that connect the same nodes as all links do."""
    members = _assign_lsh_buckets(nodes, search)
    key = _row_key(col("text_hash"))
    nodes = nodes.select(key, "*")
    wanted = nodes.join(members, "node", "left_semi")
    suspects = store(
        salted_join(documents.select(key, "text"), wanted, ["key"], sizes=nodes)
        .select("node", "n_shingles", "registers", "text")
        .dropDuplicates(["node"])
    )
    sketches = suspects.drop("text")
    node_texts = suspects.select("node", "text")

    def compare(tiled: DataFrame) -> DataFrame:
        candidates = tiled.join(sketches, "node")
        plausible = map_tiles(candidates, search.screen, candidates.schema).join(
            node_texts, "node"
        )
        return store(map_tiles(plausible, search.confirm, "src long, dst long"))

    leaders = store(_select_bucket_leaders(members, block))
    members = members.drop("n_rows", "load")
    stars = _build_star_tiles(salted_join(members, leaders, ["bucket"]))
    labels = connected_components(compare(stars)).toDF("node", "component")

    led = leaders.join(labels.toDF("leader", "main"), "leader", "left")
    rest = (
        salted_join(
            members.join(labels, "node", "left"), led, ["bucket"], sizes=leaders
        )
        .filter("node <> leader AND n_rows > 2")
        .selectExpr("bucket", "node", "weight", "nvl(component <> main, true) AS probe")
    )
    return compare(tiles(store(rest), block)).union(labels)


def _select_bucket_leaders(members: DataFrame, block: int) -> DataFrame:
    """Return ``(bucket, n_rows, leader, n_blocks)``, with the blocks of a leader's heaviest bucket.

    The member whose buckets are fullest is the likeliest to be what the others were made from.
    """
    own_buckets = Window.partitionBy("node")
    n_blocks = ceil(F.max("load").over(own_buckets) / block).alias("n_blocks")
    rank = struct(F.sum("n_rows").over(own_buckets).alias("reach"), "node", n_blocks)
    return (
        members.withColumn("rank", rank)
        .groupBy("bucket", "n_rows")
        .agg(F.max("rank").alias("best"))
        .selectExpr("bucket", "n_rows", "best.node AS leader", "best.n_blocks")
    )


def _build_star_tiles(led: DataFrame) -> DataFrame:
    """Deal each leader's followers into its ``n_blocks`` tiles, with the leader on their left side.

    They meet once, however many buckets they share. As near copies share many, a tile holds little
    more than one block, and at worst one per band.
    """
    bucket = "struct(0 AS band, leader AS key)"
    block = "pmod(xxhash64(node), n_blocks)"
    return (
        led.filter("node <> leader")
        .selectExpr(
            f"struct({bucket} AS bucket, {block} AS block) AS tile",
            "stack(2, leader, true, false, node, false, true) AS (node, is_left, is_right)",
        )
        .distinct()
    )


def _assign_lsh_buckets(nodes: DataFrame, search: "_Search") -> DataFrame:
    """Store ``(bucket, node, weight, n_rows, load)`` for the buckets that hold several nodes.

    The last two are the number and the total weight of the bucket's members.
    """
    # A smaller set is too unlike even its nearest superset, so only its exact copies are linked.
    linkable = nodes.filter(search.reaches(col("n_shingles"), col("n_shingles") + 1))
    keys = texts.chunked_udf(search.bands, "array<long>")("registers").alias("keys")
    banded = store(linkable.select("node", "n_shingles", keys))
    entries = banded.selectExpr(
        "posexplode(keys) AS (band, key)",
        "node",
        f"n_shingles + {NODE_OVERHEAD_SHINGLES} AS weight",
    )
    sizes = entries.groupBy("band", "key").agg(
        count("*").alias("n_rows"), F.sum("weight").alias("load")
    )
    shared = store(sizes.filter("n_rows > 1"))
    members = store(
        salted_join(entries, shared, ["band", "key"]).selectExpr(
            "struct(band, key) AS bucket", "node", "weight", "n_rows", "load"
        )
    )
    delete_materialized(banded, shared)
    return members


class _Search(NamedTuple):
    """The parameters of a search, with the steps that run inside tasks."""

    threshold: Fraction
    shingle_words: int
    band_rows: int

    @classmethod
    def of(cls, threshold: float, shingle_words: int) -> "_Search":
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        lengths = np.arange(1, N_BUCKETS + 1)
        missed = (1 - threshold**lengths) ** (N_BUCKETS // lengths)
        band_rows = int(lengths[missed <= FALSE_NEGATIVE_RATE].max(initial=1))
        return cls(
            Fraction(threshold).limit_denominator(10**6), shingle_words, band_rows
        )

    def reaches(self, n_shared, n_united):
        """Whether an intersection and a union, as arrays or columns, meet the threshold exactly."""
        return (
            n_shared * self.threshold.denominator >= n_united * self.threshold.numerator
        )

    def sketch(self, documents: pa.Array) -> list:
        sets = compute_shingle_sets(documents, self.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        registers = sketch_sets(np.concatenate(sets), sizes)
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return [
            sizes,
            pa.array(digests),
            pa.array([row.tobytes() for row in registers]),
        ]

    def bands(self, sketches: pa.Array) -> pa.Array:
        keys = compute_band_keys(_decode_registers(sketches), self.band_rows)
        return texts.build_list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))

    def screen(
        self, members: pa.RecordBatch, slices: list[slice]
    ) -> Iterator[pa.RecordBatch]:
        """Keep the members of each tile that have a plausible partner in it."""
        wanted = np.zeros(members.num_rows, bool)
        for tile, pairs in self._plausible(members, slices):
            for one, others in pairs:
                wanted[tile][[one, *others]] = True
        yield members.filter(wanted)

    def confirm(
        self, members: pa.RecordBatch, slices: list[slice]
    ) -> Iterator[pa.RecordBatch]:
        """Check plausible pairs on their full sets, unless they are connected by then."""
        nodes = members["node"].to_numpy()
        roots = nodes.copy()
        for tile, pairs in self._plausible(members, slices):
            sets = compute_shingle_sets(members["text"][tile], self.shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
            codes, root = np.split(codes, sizes.cumsum()), roots[tile]
            for one, others in pairs:
                others = others[root[others] != root[one]]
                if not len(others):
                    continue
                in_one = np.zeros(len(distinct), bool)
                in_one[codes[one]] = True
                hits = in_one[np.concatenate([codes[other] for other in others])]
                n_shared = texts.sum_lists(hits, sizes[others])
                linked = others[
                    self.reaches(n_shared, sizes[one] + sizes[others] - n_shared)
                ]
                root[np.isin(root, root[linked])] = root[one]
        yield pa.record_batch({"src": nodes, "dst": roots}).filter(nodes != roots)

    def _plausible(
        self, members: pa.RecordBatch, slices: list[slice]
    ) -> Iterator[tuple]:
        """Yield each tile with ``(member, partners)`` for the pairs that the estimate allows.

        Members are numbered within the tile. A pair that shares an earlier band is left to that.
        """
        registers = _decode_registers(members["registers"])
        keys = compute_band_keys(registers, self.band_rows)
        bands = pc.struct_field(members["tile"], ["bucket", "band"]).to_numpy()
        sizes, is_left, is_right = (
            members[name].to_numpy(zero_copy_only=False)
            for name in ("n_shingles", "is_left", "is_right")
        )
        threshold = float(self.threshold)
        for tile in slices:
            rows = np.arange(tile.start, tile.stop)
            band = bands[tile.start]
            pairs = []
            right = rows[is_right[tile]]
            for one in rows[is_left[tile]]:
                others = right[right > one] if is_right[one] else right
                others = others[(keys[others, :band] != keys[one, :band]).all(axis=1)]
                if not len(others):
                    continue
                estimates, n_filled = estimate_jaccard(
                    registers[one], sizes[one], registers[others], sizes[others]
                )
                # One register more is allowed for, which matters only at thresholds near 1.
                error = (
                    ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / n_filled)
                    + 1 / n_filled
                )
                if len(others := others[estimates + error >= threshold]):
                    pairs.append((one - tile.start, others - tile.start))
            yield tile, pairs


def _decode_registers(sketches: pa.Array) -> np.ndarray:
    return texts.flatten_bytes(sketches)[0].view(np.uint16).reshape(-1, N_BUCKETS)
