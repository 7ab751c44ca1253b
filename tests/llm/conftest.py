import pytest
from tokenizers import Tokenizer

from trapline.llm.encoding import DEFAULT_BPE_FILE, resolve_tokenizer_path


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that gets token ids directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(None, DEFAULT_BPE_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
