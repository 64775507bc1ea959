import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import documents, keeps_clashing_columns, with_clashing_columns


def run_stages(spark, docs, data_dir) -> dict[str, list[dict]]:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    return {
        name: pq.read_table(f"{data_dir}/out/{name}").to_pylist()
        for name in stage_names
    }


def test_each_stage_consumes_previous_stage_output(spark, small_dir, tmp_path):
    sample = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    en_words = [
        word for row in sample if row["lang"] == "en" for word in row["text"].split()
    ]
    vocab = list(dict.fromkeys(en_words))
    clean_texts = [" ".join(vocab[200 * n : 200 * n + 200]) for n in range(20)]
    rows = [(n, text, "en", f"source {n % 3}") for n, text in enumerate(clean_texts)]
    rows += [
        (20, " ".join(en_words * 3), None, None),
        (None, " ".join(vocab[-200:]), None, None),
    ]
    rows += [
        (30, None),
        (31, ""),
        (32, "1234 5678"),
        (33, "Съешь же ещё этих мягких булок"),
    ]
    rows += [(40, clean_texts[0].replace(" ", "\n")), rows[1], (None, clean_texts[2])]
    rows += [(50, clean_texts[3] + " more"), (51, clean_texts[3].upper())]
    docs = with_clashing_columns(documents(spark, rows))

    results = run_stages(spark, docs, tmp_path)
    ids = {
        name: sorted(row["doc_id"] or 0 for row in output)
        for name, output in results.items()
    }
    assert ids["language_id"] == [0, 0, 0, 1, *range(1, 21), 40, 50, 51]
    assert ids["exact_dedup"] == [0, *range(21), 50, 51]
    assert ids["near_dedup"] == [0, *range(21)]
    assert set(ids["source_mixing"]) < set(ids["near_dedup"])
    assert ids["byte_bpe"] == ids["source_mixing"] != []
    assert all(
        row["round_trip_ok"] and row["n_tokens"] for row in results.pop("byte_bpe")
    )
    for output in results.values():
        assert list(output[0]) == docs.columns and keeps_clashing_columns(output)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert not any(run_stages(spark, documents(spark, []), tmp_path).values())
