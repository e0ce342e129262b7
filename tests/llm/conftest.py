import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from tallyhouse.llm.chunked_encoding import SPLIT_PATTERN
from tallyhouse.llm.corpus import BYTE_RANKS_FILE, get_tokenizer_path


@pytest.fixture(scope="session")
def library_encoding():
    """Return the reference tiktoken encoding for the byte-level BPE vocabulary."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv("TIKTOKEN_CACHE_DIR", "")
        ranks = load_tiktoken_bpe(get_tokenizer_path(BYTE_RANKS_FILE))
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
