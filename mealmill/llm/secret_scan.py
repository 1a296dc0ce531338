"""Detect credentials in text using only built-in Spark functions.

Three regexes match common formats. Two character-level Markov models cover the rest: a long token
is flagged if it is far more likely under the random-string model than under the identifier model.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmill.llm.arrays import bind, characters, regex_matches
from mealmill.llm.documents import bounded_sample

# This order breaks ties between spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_STRING = "[0-9a-f]{32,}"
LONG_TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

# State 0 represents both the start of a token and any character outside the alphabet.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_STATES = len(_ALPHABET) + 1
_SMOOTHING = 0.5
# Words that are common in source code and paths but may be missing from a prose corpus.
_CODE_WORDS = """
    abstract access account action adapter address application array async attribute backup block
    buffer builder cache callback channel check class client column command compile component
    config connection context controller count create current customer database default delete
    directory display document download element engine error event exception execute export factory
    field file filter format function generate get global graph group handler header helper image
    import include index input instance interface item java job json key layout length library
    list load local manager maximum message method minimum model module name network next node
    number object option order output package page parse path process product property provider
    public query queue read remove request resource response result return schema search server
    service session set size source start status stream string system table task test thread
    timeout type update user utils validate value version view window worker wrapper write
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (secret vs. identifier) for each state transition."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio (random string vs. identifier), in nats."""
        lookup = F.split(F.lit(" ".join(map(str, self.log_ratios))), " ").cast(
            "array<double>"
        )
        return F.aggregate(
            _transition_indices(token), F.lit(0.0), lambda acc, idx: acc + lookup[idx]
        )


def train_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov models on all ``(token, is_secret)`` rows, ignoring rows with nulls.

    Only the 67 x 67 transition matrix is collected. With no samples, no token is flagged as random.
    """
    observed = samples.select(
        F.explode(_transition_indices(F.col("token"))).alias("step"), "is_secret"
    )
    all_transitions = samples.sparkSession.range(_STATES**2).select(
        F.col("id").alias("step")
    )
    counts = (
        observed.unionByName(all_transitions, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            (F.count_if("is_secret") + _SMOOTHING).alias("secret"),
            (F.count_if(~F.col("is_secret")) + _SMOOTHING).alias("ordinary"),
        )
    )

    def log_probability(count_col: str) -> Column:
        source_state_window = Window.partitionBy(F.floor(F.col("step") / _STATES))
        return F.log(F.col(count_col) / F.sum(count_col).over(source_state_window))

    log_ratio = F.round(log_probability("secret") - log_probability("ordinary"), 3)
    return SecretModel(
        tuple(value for _, value in sorted(counts.select("step", log_ratio).collect()))
    )


def bootstrap_samples(
    documents: DataFrame, max_documents: int = 1_000, max_words: int = 3_000
) -> DataFrame:
    """Generate labelled samples from up to ``max_words`` words of ``max_documents`` documents.

    Identifiers combine corpus words in common naming styles, so the corpus's languages are not
    flagged as random. Secrets are digests of the same words in common key encodings.
    """
    words = (
        bounded_sample(documents, "doc_id", max_documents)
        .select(
            F.explode(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]{2,19}\b"), 0))
        )
        .select(F.lower("col").alias("word"))
        .distinct()
        .orderBy(F.xxhash64("word"))
        .limit(max_words)
        .union(documents.sparkSession.range(1).select(F.explode(F.lit(_CODE_WORDS))))
    )
    word = F.col("word")
    code_word = F.lit(_CODE_WORDS)[F.pmod(F.hash(word), F.lit(len(_CODE_WORDS)))]
    number = F.pmod(F.hash(code_word, word), F.lit(2100)).cast("string")
    identifiers = [
        F.concat(code_word, F.initcap(word)),
        F.concat(F.initcap(word), F.initcap(code_word)),
        F.upper(F.concat_ws("_", word, code_word)),
        F.concat_ws("_", code_word, word, number),
        F.concat_ws("-", word, code_word),
        F.concat_ws("/", code_word, word, code_word),
    ]
    digest = F.sha2(word, 256)
    encoded = F.base64(F.unhex(digest)).substr(1, 42)
    secrets = [
        digest.substr(1, 32),
        F.upper(digest.substr(33, 32)),
        encoded,
        F.translate(F.reverse(encoded), "+/", "-_"),
    ]
    labelled = [
        F.struct(token.alias("token"), F.lit(is_secret).alias("is_secret"))
        for tokens, is_secret in ((identifiers, False), (secrets, True))
        for token in tokens
    ]
    return words.select(F.inline(F.array(*labelled)))


def with_secrets(
    documents: DataFrame, model: SecretModel, min_log_ratio: float = 10.0
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans in code points, sorted by start.

    Spans of the same kind never overlap, but different kinds may. Rows are processed independently.
    Null or empty text has no spans. Tokens without letters count as numbers, never as ``random``.
    """

    def is_long_assignment(value: Column) -> Column:
        return (
            F.length(F.regexp_extract(value, ASSIGNMENT, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def is_random(value: Column) -> Column:
        return value.rlike("[A-Za-z]") & (
            model.log_likelihood_ratio(value) >= min_log_ratio
        )

    def find_spans(kind: str, pattern: str, predicate=lambda _: F.lit(True)) -> Column:
        rank = F.lit(SECRET_KINDS.index(kind)).alias("rank")
        matches = F.filter(
            regex_matches(F.col("text"), pattern), lambda m: predicate(m["value"])
        )
        return F.transform(
            matches,
            lambda m: F.struct(m["start"].alias("start"), rank, m["end"].alias("end")),
        )

    spans = F.concat(
        find_spans("assign", ASSIGNMENT, is_long_assignment),
        find_spans("access", ACCESS_KEY),
        find_spans("hex", HEX_STRING),
        find_spans("random", LONG_TOKEN, is_random),
    )
    labelled_spans = F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            F.lit(list(SECRET_KINDS))[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return documents.withColumn("secrets", labelled_spans)


def _transition_indices(token: Column) -> Column:
    """Return the flat index of each character's (previous state, current state) transition."""
    state_lookup = F.lit(
        [_ALPHABET.find(chr(code_point)) + 1 for code_point in range(128)]
    )
    states = F.transform(
        characters(token),
        lambda char: F.coalesce(F.get(state_lookup, F.ascii(char)), F.lit(0)),
    )
    return bind(
        states,
        lambda sequence: F.transform(
            sequence,
            lambda state, i: F.coalesce(F.get(sequence, i - 1), F.lit(0)) * _STATES
            + state,
        ),
    )
