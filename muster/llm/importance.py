"""Select documents that resemble a target corpus, by importance resampling (Xie et al. 2023).

Generative models over hashed unigrams and bigrams are fitted to the target and raw corpora. A
document's weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights and
taking the top k is equivalent to weighted sampling without replacement.
"""

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from muster.llm.arrays import each_value, hash_rows, sum_counts
from muster.llm.documents import SEED, doc_id, text_bytes
from muster.operators.running import with_running_totals
from muster.runtime.storage import materialize, release

NUM_BUCKETS = 2**16
MAX_EXAMPLES = 200_000

# Pseudocount added to each bucket's observed and expected counts, so that sampling noise in rare
# buckets has little effect on their ratio.
SMOOTHING = 10.0

# Matches a run of letters, digits and non-ASCII bytes, or a run of punctuation.
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+")


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    num_buckets: int = NUM_BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, sampling ``rank`` and a ``kept`` flag for each row.

    Exactly ``fraction`` of the rows, rounded, are kept. Both models are fitted on all their texts
    without truncation. Null and blank texts get a null weight and rank last. If ``target`` is
    empty, all other weights are equal. Noise is derived from the id and text, so duplicate rows tie
    and get consecutive ranks.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share must be from 0 to 1")
    log_ratios = compute_log_ratios(
        count_ngrams(target, num_buckets), count_ngrams(docs, num_buckets)
    )

    @F.arrow_udf(DoubleType())
    def log_weight(texts: pa.Array) -> pa.Array:
        bucket_ids = (hash_ngrams(text, num_buckets) for text in each_value(texts))
        return pa.array(
            (log_ratios[ids].sum() if len(ids) else None for ids in bucket_ids),
            pa.float64(),
        )

    sample_hash = F.xxhash64(F.lit(seed), doc_id(), text_bytes()).alias("lot")
    scored = docs.select(
        doc_id(), log_weight(text_bytes()).alias("log_weight"), sample_hash
    )
    scored = materialize(scored, "weights")
    top_k = round(fraction * scored.count())

    uniform = (F.shiftrightunsigned("lot", 12) + 0.5) / 2**52
    negated_key = F.log(-F.log(uniform)) - F.col("log_weight")
    keyed = scored.withColumn("draw", F.coalesce(negated_key, F.lit(float("inf"))))
    ranked = with_running_totals(keyed, [], ["draw", "lot", "doc_id"], rank=F.lit(1))
    release(scored)
    return ranked.select(
        "doc_id", "log_weight", "rank", (F.col("rank") <= top_k).alias("kept")
    )


def sample_target_docs(
    docs: DataFrame,
    target_ids: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Build a target corpus from the documents whose ``doc_id`` is in ``target_ids``.

    If there are more than ``max_examples`` ids, a seeded sample is used. This bounds the size of
    the broadcast, which avoids shuffling the text.
    """
    ids = target_ids.select(doc_id()).dropna().distinct()
    sampled_ids = ids.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(max_examples)
    return docs.join(F.broadcast(sampled_ids), "doc_id", "semi")


def hash_ngrams(text: bytes, num_buckets: int) -> np.ndarray:
    """Return the hash bucket of each unigram and bigram, after lowercasing ASCII letters."""
    tokens = np.fromiter(map(crc32, TOKEN.findall(text.lower())), np.uint64)
    ngrams = np.concatenate([tokens, tokens[:-1] << 32 | tokens[1:]])
    return ((hash_rows(ngrams[:, None]) >> 32) * num_buckets >> 32).astype(np.intp)


def count_ngrams(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(num_buckets, np.int64)
        for text in each_value(batch["text"]):
            np.add.at(counts, hash_ngrams(text, num_buckets), 1)
        return counts

    return sum_counts(docs.select(text_bytes().alias("text")), count_batch, num_buckets)


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket."""
    raw_probs = (raw_counts + 0.5) / (raw_counts + 0.5).sum()
    ratios = (target_counts + SMOOTHING) / (raw_probs * target_counts.sum() + SMOOTHING)
    return np.log(ratios / (ratios @ raw_probs))
