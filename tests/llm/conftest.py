import pytest

from spokehouse.llm.pieces import tokenizer_path
from spokehouse.llm.queries import PIECE_MODEL


@pytest.fixture(scope="session")
def model_path() -> str:
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the task size and broadcast limits so a few hundred rows exercise the large-corpus code paths."""
    limits = {
        "llm.postings.BUCKET_POSTINGS": 700,
        "llm.postings.FAN_OUT": 4,
        "llm.passages.SHARD_BYTES": 9000,
        "llm.passages.BLOCK_WINDOWS": 10,
        "llm.voronoi.TASK_MEMBERS": 9,
        "llm.embeddings.BLOCK_VECTORS": 40,
        "operators.joins.MAX_BROADCAST_IDS": 0,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(f"spokehouse.{name}", limit)
