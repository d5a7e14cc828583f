from collections import Counter

import corpus_pipeline
from tests.llm.texts import documents, prose


def test_stages_keep_clean_documents_once(spark, tmp_path):
    texts = [prose(i, 80) for i in range(40)] + [prose(0, 80), prose(1, 80) + " more", "short"]
    docs = documents(spark, texts, [f"s{i % 4}" for i in range(43)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert {r.doc_id for r in kept.collect()} >= set(range(40)), name
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    times = Counter(r.doc_id for r in rows)
    assert set(times) == set(range(40)) and set(times.values()) <= {1, 2}
    assert all(r.n_tokens == len(r.ids) for r in rows)
