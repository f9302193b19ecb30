"""Cluster near-duplicate documents using an inverted index over MinHash signature coordinates.

1. Exact deduplication: documents with identical shingle sets are reduced to one representative.
2. Prefix filtering: each document is indexed only under its rarest (coordinate, value) terms, just
   enough that two signatures with the required collisions must share a posting list. Boilerplate
   is frequent, so it stays out of the index. Posting lists that largely overlap are merged.
3. Pre-clustering: oversized lists are first linked within small overlapping tiles. This connects
   a large group of near-duplicates into one component with work linear in its size.
4. Full comparison: all lists are then compared tile by tile, skipping pairs in the same component.
   Collisions are counted on short sketches, and candidates are verified on their full shingle sets.

Pairs are only generated inside a tile of bounded size, which emits at most one edge per document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from loanmart.llm.components import connected_components
from loanmart.llm.documents import (
    group_exact_duplicates,
    deduplicate_by_doc_id,
    lookup_texts,
    unwrap_rows,
    sanitized_text,
)
from loanmart.llm.hot_keys import detect_hot_keys, with_key_aggregates
from loanmart.llm.minhash import PROFILE_SCHEMA, SimilarityConfig
from loanmart.llm.tasks import map_group_batches, map_texts
from loanmart.operators.skew import skew_aware_join
from loanmart.operators.unions import union_all
from loanmart.runtime import TempTableScope, materialize

BLOCK_DOCS = 128

# A document takes one extra slot per this many shingles, which bounds a block's size in bytes.
_SHINGLES_PER_SLOT = 4096

# Pre-clustering limits: oversized lists used per document, and blocking rounds per list.
# The second round connects the tiles of the first.
_OVERSIZED_LISTS_PER_DOC = 2
_BLOCKING_ROUNDS = 2

_TILE_MEMBER_SCHEMA = (
    "tile long, doc_id long, component long, n_shingles long, sketch binary"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and a `kept` flag for each `doc_id`.

    `component_id` is the smallest id in a connected component of similar documents, and that
    document is the one kept. Null texts and texts without words match nothing. Rows with a null id
    are dropped, duplicate ids are resolved as in `deduplicate_by_doc_id`, and other columns are
    ignored.

    Args:
        block_docs: approximate block size; a tile holds two blocks. Does not affect the result.
    """
    profile = map_texts(similarity.profile, PROFILE_SCHEMA, sanitized_text())
    with TempTableScope() as scope:
        exact_groups = group_exact_duplicates(docs, profile, summary=col("n_shingles"))
        inverted_index = _build_inverted_index(exact_groups.originals, similarity)
        scope.release(exact_groups.originals)

        initial_components = connected_components(
            _links(docs, _tile_oversized_lists(inverted_index, block_docs), similarity)
        )
        tiles = _build_remaining_tiles(inverted_index, initial_components, block_docs)
        candidates = map_group_batches(
            tiles, ["tile"], similarity.screen, _TILE_MEMBER_SCHEMA
        )
        components = connected_components(
            union_all([initial_components, _links(docs, candidates, similarity)])
        )
        return scope.keep(
            materialize(_assign_components(exact_groups.members, components))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per `find_near_duplicate_groups` group, plus rows with a null id."""
    groups = find_near_duplicate_groups(docs, similarity)
    duplicate_ids = materialize(groups.filter("NOT kept").select("doc_id"))
    deduplicated = unwrap_rows(
        deduplicate_by_doc_id(docs).join(duplicate_ids, "doc_id", "left_anti")
    )
    return union_all([deduplicated, docs.filter(col("doc_id").isNull())])


def _assign_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each document the component of its exact-duplicate group's representative."""
    hot_keys = detect_hot_keys(members, "original_id")
    with_roots = skew_aware_join(
        members, components.toDF("original_id", "root"), hot_keys, ["doc_id"]
    )
    has_words = col("summary") > 0
    root = when(has_words, coalesce("root", "original_id")).otherwise(col("doc_id"))
    return with_roots.select(
        "doc_id",
        col("summary").alias("n_shingles"),
        root.alias("component_id"),
        (root == col("doc_id")).alias("kept"),
    )


def _build_inverted_index(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize the inverted index: the documents of each posting list, with their sketches."""
    with TempTableScope() as scope:
        posting_lists = _merge_posting_lists(
            _build_prefix_postings(profiles.filter("n_shingles > 0"), similarity)
        )
        return scope.keep(
            materialize(posting_lists.join(profiles.drop("signature"), "doc_id"))
        )


def _build_prefix_postings(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index each document under its rarest terms, excluding terms unique to that document."""
    terms = profiles.select("doc_id", explode("signature").alias("term"))
    total_terms = profiles.count() * similarity.coordinates
    shared_terms = with_key_aggregates(
        terms, "term", {"holders": count("*")}, total_terms
    ).filter("holders > 1")
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "term")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared_terms.withColumns(
        {
            "rank": row_number().over(frequency_window),
            "shared_terms": count("*").over(unbounded_window),
        }
    )
    prefixes = ranked.filter(col("rank") >= similarity.min_collisions)
    return materialize(prefixes.select("term", "doc_id", "shared_terms"))


def _merge_posting_lists(postings: DataFrame) -> DataFrame:
    """Return the posting lists with multiple documents, as (`list`, `size`, `doc_id`) rows.

    Similar documents share most of their terms, but should be compared once rather than per term.
    Lists with the same anchor (the member with the most shared terms) are therefore merged, unless
    that would increase the number of pairs.
    """
    anchor = max_by("doc_id", struct("shared_terms", "doc_id")).alias("anchor")
    list_stats = (
        postings.groupBy("term")
        .agg(count("*").alias("size"), anchor)
        .filter("size > 1")
    )
    anchored_postings = materialize(postings.join(materialize(list_stats), "term"))
    # Cast to double because the squared size of a very long list overflows a long.
    pair_count = F.sum(col("size").cast("double")).alias("pairs")
    pairs_per_doc = anchored_postings.groupBy("anchor", "doc_id").agg(pair_count)
    aggregates = count("*").alias("union"), F.sum("pairs").alias("pairs")
    anchor_stats = pairs_per_doc.groupBy("anchor").agg(*aggregates)
    mergeable_anchors = materialize(
        anchor_stats.filter(col("union") ** 2 <= col("pairs"))
    )
    list_id = when(col("union").isNull(), col("term")).otherwise(xxhash64("anchor"))
    return (
        anchored_postings.join(mergeable_anchors, "anchor", "left")
        .select(
            list_id.alias("list"), coalesce("union", "size").alias("size"), "doc_id"
        )
        .distinct()
    )


def _tile_oversized_lists(inverted_index: DataFrame, block_docs: int) -> DataFrame:
    """Hash-partition lists longer than a block into single-block tiles, once per blocking round."""
    list_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("size"), "list")
    )
    oversized = inverted_index.filter(col("size") > block_docs).withColumn(
        "choice", list_rank
    )
    replicated = oversized.filter(
        col("choice") <= _OVERSIZED_LISTS_PER_DOC
    ).withColumns(
        {
            "deal": explode(sequence(lit(1), lit(_BLOCKING_ROUNDS))),
            "component": col("doc_id"),
        }
    )
    block = _assign_block(ceil(col("size") * _slot_count() / block_docs), "deal")
    return _select_tile_members(replicated, xxhash64("list", "deal", block))


def _build_remaining_tiles(
    inverted_index: DataFrame, initial_components: DataFrame, block_docs: int
) -> DataFrame:
    """Build tiles covering every pair in a list, except pairs within its largest component."""
    with_roots = inverted_index.join(
        initial_components.toDF("doc_id", "root"), "doc_id", "left"
    )
    postings = with_roots.withColumn("component", coalesce("root", "doc_id"))
    component_sizes = postings.groupBy("list", "component").agg(
        F.sum(_slot_count()).alias("places")
    )
    main_slots = F.max("places")
    other_slots = F.sum("places") - F.max("places")
    dedicated_slots = when(main_slots + other_slots > block_docs, main_slots).otherwise(
        0
    )
    list_stats = component_sizes.groupBy("list").agg(
        max_by("component", "places").alias("main"),
        ceil(other_slots / block_docs).alias("open_blocks"),
        ceil(dedicated_slots / block_docs).alias("main_blocks"),
    )
    postings = postings.join(materialize(list_stats.filter("open_blocks > 0")), "list")

    # The largest component gets dedicated blocks, numbered after and paired only with the others.
    open_blocks = col("open_blocks")
    main_blocks = col("main_blocks")
    is_main = (col("component") == col("main")) & (main_blocks > 0)
    block = when(is_main, open_blocks + _assign_block(main_blocks)).otherwise(
        _assign_block(open_blocks)
    )
    num_paired_blocks = when(is_main, open_blocks).otherwise(open_blocks + main_blocks)
    replicated = postings.withColumn(
        "other", explode(sequence(lit(0), num_paired_blocks - 1))
    )
    return _select_tile_members(
        replicated, xxhash64("list", least(block, "other"), greatest(block, "other"))
    )


def _links(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each tile's members on their full shingle sets and return the similarity edges."""
    members = materialize(members)
    tiles = collect_list(struct("tile", "component", "n_shingles", "sketch")).alias(
        "tiles"
    )
    texts = lookup_texts(docs, members).join(
        members.groupBy("doc_id").agg(tiles), "doc_id"
    )
    shingles = map_texts(similarity.shingles, "shingles binary", col("text"))[
        "shingles"
    ]
    shingle_sets = texts.select("tiles", shingles.alias("shingles")).select(
        inline("tiles"), "shingles"
    )
    return map_group_batches(
        shingle_sets, ["tile"], similarity.link, "node long, parent long"
    )


def _select_tile_members(df: DataFrame, tile: Column) -> DataFrame:
    return df.select(tile.alias("tile"), "doc_id", "component", "n_shingles", "sketch")


def _slot_count() -> Column:
    return 1 + floor(col("n_shingles") / _SHINGLES_PER_SLOT)


def _assign_block(num_blocks: Column, *salt_cols: str) -> Column:
    return pmod(xxhash64("doc_id", "list", *salt_cols), num_blocks)
