from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from quayside.llm.arrays import HashSet, mix64, rolling_hashes
from quayside.llm.components import connected_components
from quayside.llm.corpus import select_texts_with_id, ensure_deterministic_order
from quayside.llm.exchange import Exchange
from quayside.llm.hash_arrays import HashArrays, fetch_to_local
from quayside.llm.repeats import OCCURRENCE_FIELDS, count_repeats, spread_hot_keys
from quayside.llm.words import PUNCTUATION_SPLITTER, WHITESPACE_SPLITTER
from quayside.llm.workers import iter_slices
from quayside.session import create_local_dataframe
from quayside.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    make_random_text,
    spaced_words,
    windows,
)


@pytest.mark.parametrize(
    "splitter, plainly",
    [(WHITESPACE_SPLITTER, spaced_words), (PUNCTUATION_SPLITTER, plain_words)],
)
def test_splitter_matches_regex_reference(splitter, plainly):
    texts = [*EDGE_CASE_TEXTS, "".join(map(chr, range(300))), "end", "start"]
    words = splitter.split(pa.array(["skipped", *texts])[1:], lower=True)
    assert words.counts.tolist() == [len(plainly(text)) for text in texts]
    assert words.take(np.arange(len(words))).to_pylist() == [
        word.encode() for text in texts for word in plainly(text)
    ]


def test_hashes_match_only_for_equal_words_and_windows():
    similar_words = [
        "a" * length + suffix for length in range(40) for suffix in ("b", "b\0", "\0b")
    ]
    swapped_words = ["x" * 8 + "a" * 8 + "b" * 8, "x" * 8 + "b" * 8 + "a" * 8]
    input_words = [
        *similar_words,
        *swapped_words,
        *similar_words,
        *make_random_text(1, 3000, vocabulary=3).split(),
    ]
    words = WHITESPACE_SPLITTER.split(pa.array([" ".join(input_words)]), lower=False)
    for width in (1, 2, 7, 35):
        hashes = rolling_hashes(words.hashes(), words.windows(width)[0], width).tolist()
        expected = windows(input_words, width)
        assert (
            len(set(zip(hashes, expected, strict=True)))
            == len(set(hashes))
            == len(set(expected))
        )


def test_hash_set_finds_all_matching_entries():
    query_indices, entry_indices = HashSet(
        np.array([2, 5, 5, 2**63], np.uint64)
    ).find(np.array([5, 3, 2**63], np.uint64))
    assert (query_indices.tolist(), entry_indices.tolist()) == ([0, 0, 2], [1, 2, 3])


def test_iter_slices_splits_on_row_boundaries():
    texts = ["aaaa", None, "bb", "c" * 50, "", "d"]
    slices = [
        batch["text"].to_pylist()
        for batch in iter_slices(pa.record_batch({"text": texts}), 5)
    ]
    assert slices == [texts[:3], texts[3:4], texts[4:]]


@pytest.mark.parametrize("bits, n_records", [(0, 5), (3, 0), (3, 1000), (20, 1000)])
def test_exchange_round_trips_records_in_correct_buckets(bits, n_records):
    exchange = Exchange(
        np.dtype([("key", "<i8"), ("small", "u1"), ("sums", "<f4", (2,))]), bits
    )
    records = np.frombuffer(
        Random(1).randbytes(n_records * exchange.dtype.itemsize), exchange.dtype
    )
    packed = exchange.pack(records, mix64(records["key"]))
    assert Counter(map(bytes, exchange.unpack(packed))) == Counter(map(bytes, records))
    for i, bucket in enumerate(packed["bucket"].to_pylist()):
        assert set(
            mix64(exchange.unpack(packed.slice(i, 1))["key"]) >> (64 - bits)
        ) == {bucket}


def make_key_records(keys):
    records = np.ones(len(keys), OCCURRENCE_FIELDS)
    records["key"], records["doc_id"] = keys, np.arange(len(keys))
    return records


def test_hot_key_routes_one_record_to_original_bucket():
    records = make_key_records([7] * 1000 + [8, 8, 9])
    records, routing_keys = spread_hot_keys(
        records, records["key"].copy(), count_up_to=3
    )
    assert (
        Counter(routing_keys.tolist()).most_common(2)[0] == (8, 2)
        and 7 in routing_keys
        and len(set(routing_keys)) == 1002
    )


def test_hot_key_representative_is_first_record():
    keys = mix64(np.arange(5000) % 7)
    records, routing_keys = spread_hot_keys(
        make_key_records(keys), ~keys, count_up_to=2
    )
    assert sorted(records["doc_id"][routing_keys == ~records["key"]]) == list(range(7))


def test_deterministic_order_sorts_shuffled_but_not_materialized_input(spark):
    shuffled_df = documents(spark, ["a"] * 30).repartition(2, "doc_id")
    orderings = (
        shuffled_df.sortWithinPartitions("doc_id", ascending=ascending)
        for ascending in (True, False)
    )
    first, second = (
        ensure_deterministic_order(select_texts_with_id(df)).collect()
        for df in orderings
    )
    materialized_df = select_texts_with_id(materialize(shuffled_df))
    assert (
        first == second
        and ensure_deterministic_order(materialized_df) is materialized_df
    )


def test_count_repeats_is_correct_across_batches():
    rng = Random(2)
    keys = [rng.choice([0, 1, rng.randrange(800)]) for _ in range(3000)]
    records = make_key_records(keys)
    key_counts = Counter(keys)
    actual = np.concatenate(
        list(
            count_repeats(
                iter(np.split(records, 30)), records.dtype, 4, held_records=50
            )
        )
    )
    expected = [
        (key, doc_id, min(key_counts[key], 4))
        for doc_id, key in enumerate(keys)
        if key_counts[key] > 1
    ]
    assert sorted(actual.tolist()) == sorted(expected)


@pytest.mark.parametrize("n_parts", [1, 8, 512])
@pytest.mark.parametrize("stored_bits", [32, 64])
def test_hash_arrays_match_dict_with_collisions_and_empty_slots(
    tmp_path, stored_bits, n_parts
):
    table = HashArrays(tmp_path.as_uri(), 1, 2, stored_bits)
    rng = Random(1)
    lookup_keys = [
        0,
        2**63 - 1,
        *(i << 31 for i in range(1, 200)),
        *(rng.getrandbits(64) for _ in range(400)),
    ]
    entries = {
        key: [key % 3 + 1, 2**40]
        for key in sorted(rng.sample(lookup_keys, 300))
        if key < 2**63
    }
    hashes = np.array(list(entries), np.uint64)
    counts = np.array(list(entries.values()))
    part_masks = (hashes // (2**63 // n_parts) == part for part in range(n_parts))
    table.write(0, ((hashes[mask], counts[mask]) for mask in part_masks), n_parts)
    table.write(1, [(np.empty(0, np.uint64), np.empty((0, 2)))])
    assert table.look_up(np.array(lookup_keys, np.uint64)).tolist() == [
        entries.get(key, [0, 0]) for key in lookup_keys
    ]


def test_hash_arrays_preserve_earlier_parts_when_code_width_grows(tmp_path):
    table = HashArrays(tmp_path.as_uri(), 0, 1)
    hashes = np.sort(mix64(np.arange(1000)))
    counts = np.arange(1.0, 1001.0)[:, None]
    table.write(0, zip(np.split(hashes, 8), np.split(counts, 8)), 8)
    assert table.look_up(hashes).tolist() == counts.tolist()


def test_remote_file_is_fetched_once(tmp_path):
    remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    for content in (b"first", b"second"):
        (tmp_path / "shard").write_bytes(content)
        fetch_to_local(remote_fs, "shard", tmp_path / "copy")
    assert (tmp_path / "copy").read_bytes() == b"first"


def test_connected_components_on_path_star_and_self_loop(spark):
    path = Random(3).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (300, 300),
        (150, 200),
        (None, 1),
    ]
    expected = dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(range(101, 201), 100)
    roots_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert sorted(roots_df.collect()) == list(expected.items())
