"""Language profiles of texts with many kinds of letter runs."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from lapsekit.llm import language


def told(texts):
    langs = ["a", "b"]
    profiles = np.random.default_rng(1).normal(size=(2, language.DIMENSIONS)).astype(np.float32)
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    found = pa.Table.from_batches(language._tell(langs, profiles)(iter([batch])))
    return found["lang_pred"].to_pylist(), found["score"].to_numpy()


def test_memory_does_not_follow_the_kinds_of_runs(monkeypatch):
    rnd = random.Random(3)
    letters = [chr(0x4E00 + i) for i in range(1000)]
    texts = ["".join(rnd.choices(letters, k=2000)) for _ in range(100)] + [None, "", "12 !", "a"]
    language._is_letter()
    tracemalloc.start()
    try:
        langs, scores = told(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 350e6  # 200,000 vectors of 1,024 places take 205 MB each time they are held
    assert langs[100:103] == ["und"] * 3 and langs[103] != "und"
    monkeypatch.setattr(language, "CELLS", 5000)
    again = told(texts)
    assert again[0] == langs and np.allclose(again[1], scores, atol=1e-5)
    assert told([None, "", "?"])[0] == ["und"] * 3
