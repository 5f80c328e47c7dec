"""Every filtering stage of the corpus pipeline returns further columns unchanged, whatever their names."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

CLASHING = ("text_key", "secrets", "found_id", "kept_id", "kept_key", "mix_key", "used_key", "lang_pred", "score", "fingerprint", "domain", "repository")


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_clashing_columns_pass_a_stage(spark, small_dir, stage):
    # Made-up documents for the test, one with a made-up credential.
    texts = [f"the quick brown fox number {i} jumps over dog {i * 7} and cat {i * 13} near river {i * 29}" for i in range(40)]
    texts += [texts[3], "password = Zx81kQ0vLm22aP9s and more words", None, "123"]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), *(f"{name} {i}" for name in CLASHING)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{name} string" for name in CLASHING)
    docs = spark.createDataFrame(rows, schema)
    kept = stage(spark, docs, small_dir)
    assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
    found = kept.collect()
    assert len(found) > 10 and all(tuple(r)[5:] == rows[r.doc_id][5:] for r in found)
