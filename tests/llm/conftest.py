import os

import pytest
from hypothesis import HealthCheck, settings
from tokenizers import Tokenizer

from erari.llm.recipe import VOCABULARY_FILE
from erari.llm.tokens import Vocabulary

settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, VOCABULARY_FILE)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes a whole text into token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
