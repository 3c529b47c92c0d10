"""Settings for mixing and packing the training corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.llm.mixing import MixPlan, plan_mix, weight_round_robin
from erari.llm.packing import pack_pieces, tokenize_into_pieces
from erari.llm.tokens import Vocabulary

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50256
PACKED_END_ID = 2
PACKED_LENGTH = 1024


def plan_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with round-robin source weights of 5, 2 and 1 and at most two epochs each."""
    return plan_mix(documents, weight_round_robin([5, 2, 1]), volume=1.5, max_epochs=2)


def plan_packing(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    vocabulary = Vocabulary.load(documents.sparkSession, VOCABULARY_FILE)
    pieces = tokenize_into_pieces(documents, vocabulary, PACKED_END_ID, PACKED_LENGTH)
    packed = pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), PACKED_LENGTH
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
