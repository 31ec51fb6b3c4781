import pytest
from tokenizers import Tokenizer

from sigmatide.llm import jobs
from sigmatide.llm.support import counts, frames, texts


@pytest.fixture(scope="session")
def word_tokenizer_file() -> str:
    return jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def word_ids(word_tokenizer_file):
    """Return a function that computes reference token ids directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(word_tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def large_corpus_plans(monkeypatch):
    """Lower the broadcast and size thresholds so that small tables use the query plans of a large corpus."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(frames, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(counts, "MAX_BROADCAST_KEYS", 20)
    monkeypatch.setattr(counts, "MAX_KEYS_IN_TASK", 50)
    monkeypatch.setattr(texts, "STRETCH_BYTES", 97)
