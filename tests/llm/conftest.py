import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, mutate_text, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    base_text = prose(1, 120)
    benchmark_text = prose(2, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{prose(seed, 20)}\n Shared LINE\t\n\n{prose(seed + 50, 5)}"
            for seed in range(10, 22)
        ],
        *[
            mutate_text(base_text, num_edits, num_edits)
            for num_edits in (0, 0, 1, 2, 3, 9)
        ],
        f"{benchmark_text.upper()}, MIT License; {benchmark_text}",
        prose(3, 30_000),
    ]
    nan, inf = float("nan"), float("inf")
    vectors = [
        [1, 0],
        [1, 0],
        [0.5, -0.25],
        None,
        [nan, 1],
        [None, 1],
        [inf, 0],
        [],
        [0, 0],
        [-1, 3, 2],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
        labels=[
            (doc_id, doc_id % 2, None if doc_id % 7 == 0 else doc_id % 3 // 2)
            for doc_id in range(40)
        ],
        benchmark=[
            (10, benchmark_text),
            (9, benchmark_text),
            (3, "A b"),
            (4, None),
            (5, "..."),
            (None, base_text),
            (6, "x"),
        ],
        pages=[(page_id, None, text) for page_id, text in enumerate(EDGE_CASE_TEXTS)],
        embeddings=[(50 * i, vector) for i, vector in enumerate(vectors)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
