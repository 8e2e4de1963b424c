"""SentencePiece encoding and decoding, with the encoding lattice built from DataFrame operations.

Each distinct word is exploded into its substrings, which are joined to the piece table. The matches
are the edges of the word's lattice, and a fold over the edges finds the Viterbi path. For a unigram
model this is the highest-scoring path. For a BPE model, one piece may follow another only if the
merges would leave that pair unchanged; exactly one path then remains (Berglund and van der Merwe,
2023), and it is the standard BPE tokenization.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    Batches,
    Columns,
    arrow_schema,
    iter_chunks,
    lengths_to_offsets,
    record_batch,
)
from gustline.llm.blocks import CompressedBlocks
from gustline.llm.long_words import LongWordEncoder
from gustline.llm.piece_model import (
    MAX_RANK,
    PieceModel,
    Detokenizer,
    MergeStage,
    PreTokenizer,
    compute_merge_history,
)
from gustline.llm.tables import select_texts

# The Spark fold is quadratic in word length, so words longer than this are encoded in Python.
LONG_WORD_BYTES = 1024
# A word is tokenized once per group of this many blocks, which bounds its list of requesting blocks.
_BLOCKS_PER_GROUP = 1024
_LATTICE_TASKS_PER_BLOCK = 6
_CHUNK_BYTES = 2 << 20
# Edges are keyed by span, encoded as end * _SPAN_BASE + start.
_SPAN_BASE = 1 << 32
_STAGES_SCHEMA = "array<struct<reach long, since int, until int, deadline int>>"


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, the token `ids` of the text, and `round_trip` (whether they decode back to it).

    Every input row produces an output row. Null or empty text has no ids, and empty input gives
    empty output. For texts and words of any length, the ids match the SentencePiece library, which
    also treats "▁" as a space. Each text is held in memory in full.
    """
    pre_tokenizer = PreTokenizer(model)
    detokenizer = Detokenizer(model)
    # Loaded only by tasks that encounter a long word.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    blocks = CompressedBlocks(select_texts(docs))
    requests = blocks.ask(
        lambda batches: _collect_distinct_words(batches, pre_tokenizer), "word string"
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    words = (
        requests.withColumn("group", F.expr(f"block div {_BLOCKS_PER_GROUP}"))
        .repartition(
            max(blocks.count * _LATTICE_TASKS_PER_BLOCK, parallelism), "word", "group"
        )
        .groupBy("word", "group")
        .agg(F.collect_list("block").alias("blocks"))
    )
    # A task holds all of its block's ids in memory, so use the narrowest type the vocabulary allows.
    ids_type = "array<short>" if model.size <= 1 << 15 else "array<int>"
    tokenized_words = tokenize_words(words, model, "group", "blocks").select(
        F.explode("blocks").alias("block"), "word", F.col("ids").cast(ids_type)
    )
    encoded = blocks.answer(
        tokenized_words,
        lambda batches, lookup_table: _encode_documents(
            batches, lookup_table, pre_tokenizer, detokenizer, broadcast_model
        ),
        f"doc_id long, ids {ids_type}, round_trip boolean",
    )
    return encoded.withColumn("ids", F.col("ids").cast("array<int>"))


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into the `text` column. Null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    detokenizer = Detokenizer(model)
    df = encoded.drop("text")

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                chunk = batch.slice(start, 256)
                yield chunk.append_column(
                    "text", pa.array(detokenizer.spell(chunk["ids"]), pa.string())
                )

    return df.mapInArrow(
        decode_batches, df.withColumn("text", F.lit(None).cast("string")).schema
    )


def tokenize_words(
    words: DataFrame, model: PieceModel, key_col: str, passthrough_col: str
) -> DataFrame:
    """Return the token `ids` of each non-empty `word`. Rows must be unique on `word` and `key_col`."""
    max_piece_length = max(2, *map(len, model.pieces))
    start, end = F.col("start"), F.col("end")
    length = F.length("word")
    # A single character is always a valid edge, using byte fallback if needed. It carries no score
    # in BPE, so there only the first character gets a row, to retain words that have no other edges.
    first_end = (
        F.when(start == 0, 1).otherwise(start + 2) if model.merges else start + 1
    )
    last_start = F.greatest(length - 2, F.lit(0)) if model.merges else length - 1
    substrings = (
        words.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn(
            "end",
            F.explode(F.sequence(first_end, F.least(start + max_piece_length, length))),
        )
        .withColumn("piece", F.col("word").substr(start + 1, end - start))
    )
    # Safe to broadcast: the piece table's size depends on the model, not on the corpus.
    pieces = _build_piece_table(words.sparkSession, model)
    span = (end.cast("long") * _SPAN_BASE + start).alias("span")
    edges = (
        substrings.join(F.broadcast(pieces), "piece", "left")
        .filter("ids IS NOT NULL OR end - start = 1")
        .select(
            "word",
            key_col,
            F.when(end == 1, F.col(passthrough_col)).alias(passthrough_col),
            F.struct(span, F.struct(start, end, span, *pieces.columns[1:])).alias(
                "edge"
            ),
        )
    )
    lattices = edges.groupBy("word", key_col).agg(
        F.map_from_entries(F.sort_array(F.collect_list("edge"))).alias("lattice"),
        F.first(passthrough_col, ignorenulls=True).alias(passthrough_col),
    )
    lattice = F.col("lattice")
    last_spans = _bpe_spans(lattice) if model.merges else _viterbi_spans(lattice, model)
    ids = _backtrack_ids(F.col("word"), lattice, last_spans, model)
    return lattices.select("word", passthrough_col, ids.alias("ids"))


def _build_piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    """Build a lookup table of each `piece` and the attributes the fold needs.

    Spark interprets higher-order functions, so anything that depends only on the piece is
    precomputed here.
    """
    if model.merges:
        ddl, ranks, rows = (
            f"rank int, heads {_STAGES_SCHEMA}, tails {_STAGES_SCHEMA}",
            model.ranks(),
            [],
        )
        for piece, (token_id, _) in model.pieces.items():
            if len(piece) > 1 and (history := compute_merge_history(piece, ranks)):
                heads = [*map(_encode_head_stage, history[0])]
                tails = [*map(_encode_tail_stage, history[1])]
                rows.append((piece, [token_id], ranks[piece], heads, tails))
    else:
        ddl = "score float"
        rows = [
            (piece, [token_id], score)
            for piece, (token_id, score) in model.pieces.items()
        ]
    # Creating the DataFrame from Arrow avoids starting Python workers on the executors.
    schema = arrow_schema(f"piece string, ids array<int>, {ddl}")
    columns = [[row[index] for row in rows] for index in range(len(schema))]
    return spark.createDataFrame(pa.Table.from_batches([record_batch(columns, schema)]))


def _encode_tail_stage(stage: MergeStage) -> dict[str, int]:
    """Encode a merge stage of a piece's last symbol, relative to the boundary after the piece.

    Adding `reach` to a span at that boundary extends it over the symbol. The stage lasts from rank
    `since` to rank `until`, and only a merge with a rank below `deadline` can consume the symbol.
    """
    length, highest_rank, rank = stage
    return {
        "reach": -length,
        "since": highest_rank,
        "until": max(highest_rank, rank),
        "deadline": rank,
    }


def _encode_head_stage(stage: MergeStage) -> dict[str, int]:
    """Encode a merge stage of a piece's first symbol, whose merges lose ties to those on their left."""
    length, _, rank = stage
    return _encode_tail_stage(stage) | {
        "reach": length * _SPAN_BASE,
        "deadline": rank + 1,
    }


def _viterbi_spans(lattice: Column, model: PieceModel) -> Column:
    """Return, for each end position, the span of the last edge on the highest-scoring path to it.

    Spark copies the accumulator at every step, so it stores backpointer spans rather than paths.
    """
    unknown_score = model.unknown_score()

    def make_cell(score: Column, span: Column) -> Column:
        return F.array(F.struct(score.alias("score"), span.alias("span")))

    def relax_edge(best: Column, edge: Column) -> Column:
        score = best[edge.start].score + F.coalesce(edge.score, F.lit(unknown_score))
        is_better = (F.size(best) == edge.end) | (score > best[edge.end].score)
        updated = F.concat(F.slice(best, 1, edge.end), make_cell(score, edge.span))
        return F.when(is_better, updated).otherwise(best)

    initial = make_cell(F.lit(0.0), F.lit(0)).cast(
        "array<struct<score double, span long>>"
    )
    return F.slice(
        F.aggregate(F.map_values(lattice), initial, relax_edge).span, 2, F.size(lattice)
    )


def _bpe_spans(lattice: Column) -> Column:
    """Return, for each end position, the span of the last edge on the unique valid BPE path to it.

    If no edge is valid, the path ends in a single character and the span is null or absent.
    """
    single_char_tails = F.from_json(
        F.lit(json.dumps([_encode_tail_stage((1, 0, MAX_RANK))])), _STAGES_SCHEMA
    )

    def extend_path(spans: Column, edge: Column) -> Column:
        prev_edge = F.try_element_at(lattice, F.get(spans, edge.start - 1))
        would_merge = _merges_across_boundary(
            F.coalesce(prev_edge.tails, single_char_tails), edge, lattice
        )
        is_valid = (F.size(spans) < edge.end) & ((edge.start == 0) | ~would_merge)
        return F.when(is_valid, F.array_insert(spans, edge.end, edge.span)).otherwise(
            spans
        )

    return F.aggregate(
        F.map_values(lattice), F.array().cast("array<long>"), extend_path
    )


def _merges_across_boundary(tails: Column, edge: Column, lattice: Column) -> Column:
    """Check whether BPE would merge across the boundary between `edge` and the preceding piece.

    `tails` are the preceding piece's tail stages. Absent such a merge, the two pieces are built in
    order of their highest rank so far, left first on ties, which determines the stages that
    overlap. The two symbols then adjacent at the boundary merge if they form an edge that ranks
    before the next merge on either side.
    """
    boundary_span = edge.start * (_SPAN_BASE + 1)

    def would_merge(tail: Column, head: Column) -> Column:
        merged_edge = F.try_element_at(lattice, boundary_span + tail.reach + head.reach)
        stages_overlap = (tail.since <= head.until) & (head.since < tail.until)
        has_priority = merged_edge.rank < F.least(tail.deadline, head.deadline)
        return stages_overlap & has_priority

    has_merge = F.exists(
        tails, lambda tail: F.exists(edge.heads, lambda head: would_merge(tail, head))
    )
    return has_merge.eqNullSafe(True)


def _backtrack_ids(
    word: Column, lattice: Column, last_spans: Column, model: PieceModel
) -> Column:
    """Backtrack from the end of the word and return the token ids along the path."""
    byte_ids = F.lit(np.array(model.byte_ids, np.int32))
    single_char_pieces = {
        piece: [token_id]
        for piece, (token_id, _) in model.pieces.items()
        if len(piece) == 1
    }
    character_ids = F.from_json(
        F.lit(json.dumps(single_char_pieces)), "map<string, array<int>>"
    )

    def encode_character(character: Column) -> Column:
        hex_bytes = F.regexp_extract_all(
            F.hex(character.cast("binary")), F.lit(".."), 0
        )
        fallback_ids = F.transform(
            hex_bytes, lambda hex_byte: byte_ids[F.conv(hex_byte, 16, 10).cast("int")]
        )
        return F.coalesce(F.try_element_at(character_ids, character), fallback_ids)

    def backtrack(spans: Column) -> Column:
        def backtrack_step(ends: Column, end: Column) -> Column:
            start = F.coalesce(
                (F.try_element_at(spans, end) % _SPAN_BASE).cast("int"), end - 1
            )
            return F.when(end == ends[0], F.array_prepend(ends, start)).otherwise(ends)

        def get_ids_ending_at(end: Column) -> Column:
            edge = F.try_element_at(lattice, F.try_element_at(spans, end))
            return F.coalesce(edge.ids, encode_character(word.substr(end, F.lit(1))))

        length = F.length(word)
        ends = F.aggregate(
            F.sequence(length, F.lit(1)), F.array(length), backtrack_step
        )
        return F.flatten(F.transform(F.array_remove(ends, 0), get_ids_ending_at))

    return _evaluate_once(last_spans, backtrack)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` reads it inside a loop."""
    return F.transform(F.array(value), func)[0]


def _collect_distinct_words(batches: Batches, pre_tokenizer: PreTokenizer) -> pa.Array:
    words_per_chunk = [
        pc.unique(pre_tokenizer.cut(chunk["text"])[0])
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES)
    ]
    words = pc.unique(pa.chunked_array(words_per_chunk, pa.large_string()))
    return words.filter(pc.invert(_is_long_word(words)))


def _is_long_word(words: pa.Array) -> pa.Array:
    return pc.greater(pc.binary_length(words), LONG_WORD_BYTES)


def _encode_documents(
    batches: Batches,
    lookup_table: pa.Table,
    pre_tokenizer: PreTokenizer,
    detokenizer: Detokenizer,
    model: Broadcast,
) -> Iterator[Columns]:
    get_encoder = cache(lambda: LongWordEncoder(PieceModel(**model.value)))
    for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
        words, word_offsets = pre_tokenizer.cut(chunk["text"])
        ids = _lookup_token_ids(
            words, lookup_table, lambda word: get_encoder().encode(word)
        )
        token_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())[
            word_offsets
        ].astype(np.int32)
        sequences = pa.ListArray.from_arrays(token_offsets, ids.flatten())
        start = 0
        for subchunk in iter_chunks([chunk]):
            subchunk_ids = sequences.slice(start, subchunk.num_rows)
            start = start + subchunk.num_rows
            decoded = pa.array(detokenizer.spell(subchunk_ids), pa.string())
            yield subchunk["doc_id"], subchunk_ids, pc.equal(decoded, subchunk["text"])


def _lookup_token_ids(
    words: pa.Array, lookup_table: pa.Table, encode_long_word: Callable
) -> pa.ListArray:
    """Return each word's token ids.

    The hash table is built on the smaller side, `words`, and probed with the block's `lookup_table`.
    """
    encoded = words.dictionary_encode()
    if long_words := encoded.dictionary.filter(
        _is_long_word(encoded.dictionary)
    ).to_pylist():
        short_word_table = lookup_table.select(["word", "ids"])
        long_word_ids = list(map(encode_long_word, long_words))
        lookup_table = pa.concat_tables(
            [
                short_word_table,
                pa.table([long_words, long_word_ids], short_word_table.schema),
            ]
        )
    positions = pc.index_in(
        lookup_table["word"], value_set=encoded.dictionary.cast(pa.string())
    )
    matched_ids = lookup_table["ids"].filter(positions.is_valid()).combine_chunks()
    return matched_ids.take(pc.sort_indices(positions.drop_null())).take(
        encoded.indices
    )
