"""Text operators on small made-up rows, against public libraries and plain versions."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pitwall.llm import byte_bpe, language_id, secret_scan, simhash, token_counts
from pitwall.llm.jobs import language_pieces, tokenizer_file
from pitwall.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, token_ids string, score string, fingerprint string"
WORDS = "the merger of 3 rivers, l'été naïve Straße don't STOP 12²  \n\t été! 中文 <|endoftext|> 😀".split(" ")


def made_up_texts(count: int) -> list:
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(0, 40))) for _ in range(count)]
    return [*texts, None, "", " ", "\n \n", "a" * 3000, "ab" * 200 + " x", "x  y  z\x00 w", texts[0], texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, f"s{i % 3}", "clash", "clash", "clash") for i, t in enumerate(made_up_texts(60))]
    return spark.createDataFrame([*rows, rows[1], (None, "no id", None, None, None, None, None)], SCHEMA)


def test_encoding_equals_the_library_and_decodes_to_the_text(docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.ByteBpe(ranks).ranks, special_tokens={})
    rows = byte_bpe.encode_texts(docs.withColumn("original", F.col("text")), ranks, decoded=True).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.original or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == coder.encode_ordinary(text)
        assert bytes(row.decoded_text) == text.encode() and row.n_tokens == len(row.token_ids) // 4


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    assert byte_bpe.encode_texts(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert simhash.simhash_groups(spark, none).count() == 0
    assert secret_scan.find_secrets(spark, none).count() == 0
    assert language_id.learn_languages(none, ["a"]) == {}
    assert [r.lang_pred for r in language_id.with_language(docs, {}, ["a"]).limit(1).collect()] == ["und"]


def test_token_counts_and_their_cache(spark, docs):
    model, cache = tokenizer_file("word_bpe_49k.json"), new_work_dir(spark, "test-token-cache")
    tokenizer = Tokenizer.from_buffer(model)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for stored in (0, 1):  # the second run finds every count in the cache and appends none
        rows = token_counts.count_tokens(spark, docs, model, cache).collect()
        assert len(rows) == docs.count()
        for row in rows:
            assert row.n_tokens == len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids)
            assert row.n_bytes == len(texts[row.doc_id].encode())
        kept = spark.read.parquet(cache)
        assert kept.count() == kept.select("digest").distinct().count()


def plain_fingerprint(text: str, width: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_version():
    for text in made_up_texts(40):
        assert simhash.fingerprint(text or "", 4) == plain_fingerprint(text or "", 4)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_sliced_comparison_finds_all_close_pairs(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 2**64, 400, dtype=np.uint64, endpoint=False)
    for bits in range(9):
        prints[200 + 20 * bits:220 + 20 * bits] = prints[:20] ^ np.uint64((1 << bits) - 1 << 7 * bits % 50)
    found = {(int(i), int(j)) for a, b in simhash.close_pairs(prints, prints[:333], radius) for i, j in zip(a, b)}
    near = np.bitwise_count(prints[:, None] ^ prints[None, :333]) <= radius
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))


def test_links_join_close_fingerprints_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    # A chain in which neighbours differ in one bit: one component that spans many blocks.
    chain = np.cumsum(1 << np.arange(60), dtype=np.int64).tolist()
    links = simhash.fingerprint_links(spark, spark.createDataFrame([(x,) for x in chain], "fingerprint long"), 1)
    roots = simhash.connected_components(spark, links)
    assert roots.count() == 60 and roots.select("root").distinct().count() == 1


def test_secrets_live_and_copied(spark):
    # All credentials here are made up for the test.
    shared, own = "EXAMPLEkey0123456789", "q8Zr2LmX0vTn5WbK"
    rows = [(i, f"é api_key = '{shared}'", f"owner{i}/repo") for i in range(4)]
    rows += [(4, f'PASSWORD: "{own}" AKIA{"Z7" * 8} and {"0a1b" * 6} token=abc', "solo/a"), (5, None, None), (5, None, None), (6, "", "solo/a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_scan.find_secrets(spark, docs).withColumn("spans", secret_scan.span_list("secrets"))
    got = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows)
    assert got[0].spans == "assign:2:33" and not got[0].secrets[0].live and got[0].secrets[0].owners == 4
    assert [s.kind for s in got[4].secrets] == ["assign", "access", "hex"] and got[4].secrets[0].live
    assert got[5].spans == got[6].spans == ""
    text = docs.join(found, "doc_id").where("doc_id = 4").select(secret_scan.redacted(F.col("text"), F.col("secrets"))).first()[0]
    assert own not in text and text.endswith("token=abc") and text.startswith("[ASSIGN]")


def test_languages_on_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    pieces = language_pieces()
    model = language_id.learn_languages(docs.where(~language_id.held_out("doc_id")), pieces, per_language=100)
    rows = language_id.with_language(docs.where(language_id.held_out("doc_id")), model, pieces).collect()
    assert np.mean([r.lang_pred == r.lang for r in rows if r.lang]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_forward_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "ab", "b", "▁ab"]
    chances = np.array([[0.1], [0.2], [0.3], [0.15], [0.05], [0.12], [1e-9]])
    want = 0.1 * 0.3 * 0.05 + 0.1 * 0.15 + 0.2 * 0.05 + 0.12  # ▁|a|b, ▁|ab, ▁a|b, ▁ab
    assert np.isclose(np.exp(language_id.PieceLattice(pieces).log_chance(["ab"], chances))[0, 0], want)


def test_ids_of_repeated_rows_share_a_group(spark, docs):
    groups = simhash.simhash_groups(spark, docs).collect()
    assert len(groups) == docs.count()
    prints = {r.fingerprint for r in groups if r.component_id == 0}
    assert all(r.component_id == 0 for r in groups if r.fingerprint in prints)


def test_pipeline_keeps_different_texts_without_an_id_or_with_the_same(spark):
    words = random.Random(3)
    texts = [" ".join(f"w{words.randrange(9999)}" for _ in range(60)) for _ in range(60)]
    rows = [(None if i < 50 else 7, text, "en", "s") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[55], (3, texts[1], "en", "s")], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    assert [r.doc_id for r in kept.where(F.col("text") == texts[1]).collect()] == [3]
    assert 40 <= corpus_pipeline.mix_to_weights(spark, kept, "").count() <= 50


def test_long_pieces_are_encoded_right_and_not_kept():
    rng = random.Random(8)
    coder = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    texts = ["".join(rng.choice("中文字符很长的词ab") for _ in range(size)) for size in (30, 50, 85, 86, 90, 400, 3000)]
    texts += ["word " + " ".join(texts), "1" * 700 + "!" * 700]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)] == [library.encode_ordinary(t) for t in texts]
    assert max(map(len, coder._known)) <= byte_bpe.LONGEST_KNOWN


def test_number_signs_are_no_words():
    assert language_id.words_of("½ ² ① Ⅷ 12 _") == [] and language_id.words_of("m² Été Ⅷth") == ["m", "été", "th"]
