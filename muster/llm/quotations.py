"""Reconstruct conversation threads from quoted text, using only Spark SQL.

Mail and forum archives often lack reply headers, but replies quote their parent with ``>``
prefixes. Each message is split into paragraphs by quote level, and their sentences are normalised
and hashed so that rewrapped and trimmed quotes still match. Each quoted sentence is matched to the
latest earlier message that contains it unquoted, and the message matching the most quoted text is
the parent. If sentence matching is inconclusive, e.g. for a quote truncated mid-sentence, sliding
word windows (shingles) are matched as well.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.documents import text_or_empty
from muster.operators.lookup import left_join_lookup
from muster.operators.running import with_running_maxima, with_running_totals
from muster.runtime.frames import union_all
from muster.runtime.storage import materialize

# A parent must match this fraction of the text quoted at one level, to exclude chance matches.
MIN_QUOTED_FRACTION = 0.25

# Words per window. A shorter paragraph forms a single window.
WINDOW_WORDS = 6

# Shorter windows often match by chance, so they count only if they match a single earlier message.
MIN_DISTINCTIVE_WORDS = 4

POINTERS_PER_TASK = 2_000_000
TURNS_PER_PART = 1_000
TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"

QUOTE_MARKS = r"^[ \t>]*>"
ATTRIBUTION = r"(?i)(wrote|writes|said|schrieb|a écrit|escribió)[^:]{0,80}:\s*$"
SENTENCE_END = r"(?<=[.!?])\s+|(?<=[。！？])"

# In scripts without spaces between words, each character is treated as a word.
UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
WORD = rf"[{UNSPACED_SCRIPTS}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPTS}]]+"


def link_replies(
    messages: DataFrame, min_fraction: float = MIN_QUOTED_FRACTION
) -> DataFrame:
    """Convert rows of ``message_id``, ``sent_at``, ``role`` and ``text`` into conversation turns.

    Each turn has ``conversation_id`` (the root message's id), a zero-based ``position``, ``depth``,
    ``message_id``, ``parent_id``, ``role``, and ``text`` with quotes and attribution lines removed.
    Turns are ordered by depth and then time, so a reply always follows its parent. If the directly
    quoted message is missing from the input, nested quotes determine the parent.

    Ids and timestamps may be of any sortable type. Null timestamps sort first and ties are broken
    by id. If two messages are quoted equally, the later one is the parent. A message with null or
    empty text, or with no matching quotes, starts a conversation. Text is never truncated. Every
    row produces a turn, including duplicates and rows with a null id; ``thread`` distinguishes
    conversations with duplicate or null ids.
    """
    ordered = messages.select(
        "sent_at", "message_id", "role", text_or_empty().alias("text")
    )
    ordered = ordered.orderBy("sent_at", "message_id", F.xxhash64("role", "text"))
    numbered = ordered.withColumn("number", F.monotonically_increasing_id())
    with_lines = numbered.withColumn("lines", _parse_lines(F.col("text")))
    parsed = with_lines.withColumn(
        "paragraphs", _group_paragraphs(F.col("lines"))
    ).select(
        "number",
        "message_id",
        "role",
        _strip_quoted_lines(F.col("lines")).alias("text"),
        _split_sentences(F.col("paragraphs")).alias("sentences"),
        F.filter("paragraphs", lambda paragraph: paragraph.level > 0).alias("quotes"),
    )
    materialized = materialize(parsed, "messages")

    replies = _resolve_threads(
        _find_parents(materialized, min_fraction), materialized.count()
    )
    replies = with_running_totals(
        replies, ["thread"], ["depth", "number"], position=F.lit(1)
    )
    turns = materialized.join(replies, "number", "left").fillna(
        0, ["position", "depth"]
    )
    root_id = F.when(F.col("depth") > 0, F.col("first_id")).otherwise(
        F.col("message_id")
    )
    return turns.select(
        root_id.alias("conversation_id"),
        "position",
        "depth",
        "message_id",
        "parent_id",
        "role",
        "text",
        F.coalesce("thread", "number").alias("thread"),
    )


def format_turn(template: str = TURN_TEMPLATE) -> Column:
    """Format a turn's role and text with a chat template. A null role defaults to ``user``."""
    role = F.coalesce(F.col("role").cast("string"), F.lit("user"))
    return F.format_string(template, role, "text")


def build_transcripts(
    turns: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    template: str = TURN_TEMPLATE,
) -> DataFrame:
    """Concatenate each conversation into ``chat`` text, splitting long ones into ``part`` rows."""
    part = F.floor(F.col("position") / turns_per_part).alias("part")
    indexed_turn = F.struct("position", format_turn(template).alias("turn"))
    sorted_turns = F.sort_array(F.collect_list(indexed_turn))
    transcripts = turns.groupBy("thread", "conversation_id", part).agg(
        F.count("*").alias("turns"),
        F.array_join(sorted_turns["turn"], "").alias("chat"),
    )
    return transcripts.drop("thread")


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a nested lambda references it."""
    return F.transform(F.array(value), func)[0]


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote ``level`` and ``body``, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, QUOTE_MARKS, 0), F.lit(">"))
        return F.struct(
            level.alias("level"), F.regexp_replace(line, QUOTE_MARKS, "").alias("body")
        )

    def drop_attributions(lines: Column) -> Column:
        def is_content(line: Column, i: Column) -> Column:
            next_line = F.get(lines, i + 1)
            next_is_blank = (F.trim(next_line.body) == "") & (
                next_line.level == line.level
            )
            quote = F.when(next_is_blank, F.get(lines, i + 2)).otherwise(next_line)
            precedes_quote = F.coalesce(quote.level, F.lit(0)) > line.level
            return ~(precedes_quote & line.body.rlike(ATTRIBUTION))

        return F.filter(lines, is_content)

    return _bind(
        F.transform(F.split(text, r"\r\n|\r|\n"), parse_line), drop_attributions
    )


def _strip_quoted_lines(lines: Column) -> Column:
    unquoted = F.array_join(F.filter(lines, lambda line: line.level == 0)["body"], "\n")
    has_quotes = F.exists(lines, lambda line: line.level > 0)
    cleaned = F.btrim(F.regexp_replace(unquoted, r"\n{3,}", "\n\n"), F.lit("\n"))
    return F.when(has_quotes, cleaned).otherwise(unquoted)


def _group_paragraphs(lines: Column) -> Column:
    """Group lines into paragraphs, each with a quote ``level`` and a concatenated ``body``."""

    def add_delimiter(line: Column, i: Column) -> Column:
        is_continuation = F.get(lines, i - 1).level.eqNullSafe(line.level) & (
            F.trim(line.body) != ""
        )
        header = F.concat(F.lit("\n"), line.level.cast("string"), F.lit("\r"))
        return F.concat(F.when(is_continuation, " ").otherwise(header), line.body)

    def parse_paragraph(fields: Column) -> Column:
        return F.struct(fields[0].cast("int").alias("level"), fields[1].alias("body"))

    paragraphs = F.array_remove(
        F.split(F.array_join(F.transform(lines, add_delimiter), ""), "\n"), ""
    )
    return F.transform(paragraphs, lambda p: _bind(F.split(p, "\r"), parse_paragraph))


def _split_sentences(paragraphs: Column) -> Column:
    """Return each sentence's ``level``, and the ``hash`` and ``size`` of its alphanumeric text."""

    def split_paragraph(paragraph: Column) -> Column:
        sentences = F.transform(
            F.split(F.lower(paragraph.body), SENTENCE_END), _keep_alphanumeric
        )
        return F.transform(
            F.array_remove(sentences, ""),
            lambda sentence: F.struct(
                paragraph.level.alias("level"),
                F.xxhash64(sentence).alias("hash"),
                F.length(sentence).alias("size"),
            ),
        )

    return F.flatten(F.transform(paragraphs, split_paragraph))


def _keep_alphanumeric(text: Column) -> Column:
    return F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _hash_windows(words: Column, width: Column) -> Column:
    """Hash every sliding window of ``width`` words."""

    def hash_window(_: Column, i: Column) -> Column:
        return F.xxhash64(
            *(F.when(width > n, F.get(words, i + n)) for n in range(WINDOW_WORDS))
        )

    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0))), hash_window
    )


def _find_parents(messages: DataFrame, min_fraction: float) -> DataFrame:
    """Return the ``parent`` (number and id) of each message that has one.

    Quotes are matched with an as-of join: rows are sorted by hash and time, and each quote takes
    the latest preceding original. This avoids join explosion and skew on very common sentences.
    """
    sentences = messages.select("number", "message_id", F.inline("sentences"))
    candidates = materialize(_select_top_parents(_match_quotes(sentences)), "leaders")
    has_majority = F.coalesce(F.col("leader.size"), F.lit(0)) * 2 > F.col("quoted")
    meets_threshold = F.col("leader.size") >= min_fraction * F.col("quoted")
    unresolved = candidates.filter(
        F.col("has_gaps") & ~(has_majority & meets_threshold)
    )
    if not unresolved.isEmpty():
        candidates = candidates.unionByName(
            _select_top_parents(_match_quoted_windows(messages, unresolved))
        )
    rank = F.struct(-F.col("level"), "leader")
    eligible = candidates.filter(meets_threshold)
    return eligible.groupBy("number").agg(
        F.max_by("leader.parent", rank).alias("parent")
    )


def _match_quotes(fragments: DataFrame, **maxima: Column) -> DataFrame:
    """Return quoted fragments, with the latest earlier original of each ``hash`` as ``parent``."""
    fragments = fragments.withColumn("is_original", F.col("level") == 0)
    source_message = F.when(F.col("is_original"), F.struct("number", "message_id"))
    fragments = fragments.withColumn("parent", source_message).drop("message_id")
    order_by = ["number", "is_original"]
    matched = with_running_maxima(
        fragments, ["hash"], order_by, parent=F.col("parent"), **maxima
    )
    return matched.filter(~F.col("is_original"))


def _match_quoted_windows(messages: DataFrame, levels: DataFrame) -> DataFrame:
    """Apply ``_match_quotes`` to the word windows quoted at the given levels.

    Each paragraph's size is divided evenly among its windows.
    """
    quotes = messages.select("number", "message_id", F.inline("quotes"))
    quotes = quotes.join(levels, ["number", "level"], "semi")
    quotes = quotes.withColumn("words", _tokenize(F.col("body")))
    quotes = quotes.withColumn("width", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    weight = F.length(_keep_alphanumeric(F.col("body"))) / (
        F.size("words") - F.col("width") + 1
    )
    hashes = _hash_windows(F.col("words"), F.col("width"))
    quoted = quotes.withColumn("size", weight).withColumn("hash", F.explode(hashes))
    quoted = materialize(quoted.drop("body", "words"), "windows")

    widths = [row.width for row in quoted.select("width").distinct().collect()]
    original_hashes = _bind(
        _tokenize(F.col("text")),
        lambda words: F.transform(
            F.lit(widths), lambda width: _hash_windows(words, width)
        ),
    )
    original_hash = F.explode(F.array_distinct(F.flatten(original_hashes))).alias(
        "hash"
    )
    originals = messages.select(
        "number", "message_id", F.lit(0).alias("level"), original_hash
    )
    fragments = quoted.unionByName(
        originals.join(quoted, "hash", "semi"), allowMissingColumns=True
    )
    matched = _match_quotes(
        fragments, minus_first=F.when(F.col("is_original"), -F.col("number"))
    )
    has_single_source = F.col("parent.number") == -F.col("minus_first")
    is_distinctive = (F.col("width") >= MIN_DISTINCTIVE_WORDS) | has_single_source
    return matched.withColumn("parent", F.when(is_distinctive, F.col("parent")))


def _select_top_parents(quotes: DataFrame) -> DataFrame:
    """Return the top parent (``leader``) and total ``quoted`` size per message and quote level."""
    scores = quotes.repartition("number").groupBy("number", "level", "parent")
    # Decimal sums are order-independent, so floating-point error cannot break ties.
    scores = scores.agg(F.sum(F.col("size").cast("decimal(18, 6)")).alias("size"))
    return scores.groupBy("number", "level").agg(
        F.max(F.when(F.isnotnull("parent"), F.struct("size", "parent"))).alias(
            "leader"
        ),
        F.sum("size").alias("quoted"),
        F.bool_or(F.isnull("parent")).alias("has_gaps"),
    )


def _resolve_threads(parents: DataFrame, message_count: int) -> DataFrame:
    """Compute each reply's ``depth`` and ``thread`` root by pointer doubling."""
    parent_pointers = parents.selectExpr(
        "number",
        "parent.message_id AS parent_id",
        "parent.number AS thread",
        "parent.message_id AS first_id",
        "1L AS depth",
        "true AS climbing",
    )
    pointers = _materialize_pointers(parent_pointers, message_count)
    resolved = []
    while active_count := (active := pointers.filter("climbing")).count():
        ancestor = F.struct("thread", "first_id", "depth").alias("above")
        lookup = union_all([pointers, *resolved]).select(
            F.col("number").alias("thread"), ancestor
        )
        resolved.append(pointers.filter("not climbing"))
        next_pointers = left_join_lookup(
            active, lookup, "thread", ["number"]
        ).selectExpr(
            "number",
            "parent_id",
            "coalesce(above.thread, thread) AS thread",
            "if(above IS NULL, first_id, above.first_id) AS first_id",
            "depth + coalesce(above.depth, 0) AS depth",
            # All active rows have the same depth, so a shorter ancestor path must end at a root.
            "above.depth <=> depth AS climbing",
        )
        pointers = _materialize_pointers(next_pointers, active_count)
    return union_all([pointers, *resolved]).drop("climbing")


def _materialize_pointers(pointers: DataFrame, row_count: int) -> DataFrame:
    """Coalesce and materialize the pointer table.

    The table is narrow and shrinks with each iteration, so keeping the partitioning of the
    message text would produce many small files.
    """
    parallelism = pointers.sparkSession.sparkContext.defaultParallelism
    return materialize(
        pointers.coalesce(max(parallelism, row_count // POINTERS_PER_TASK)), "replies"
    )
