"""Detect licences in documents by Dice similarity over word bigrams, using only built-in Spark functions.

A passage is any run of consecutive sentences, where a line break also ends a sentence. A passage that shares
s bigrams with a template of size t scores at most ``2 s / (s + t)``, and cannot share more bigrams than the
whole document does. This upper bound prunes most documents, and most templates for the documents that remain.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    array_sort,
    array_union,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.columns import sanitize_text, with_struct_fields
from tallyhouse.llm.licence_templates import Template, build_standard_templates

MATCH_THRESHOLD = 0.8

_DATED_COPYRIGHT_PATTERN = (
    r"(?:copyright|©)[ \t]*+(?:\(c\)|©)?[ \t]*+\d{4}(?:[-–, \t]++\d{4})*+"
)
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}]"
_NON_WORD_PATTERN = r"[^a-z0-9\p{L}\p{N}]+"
_SENTENCE_END_PATTERN = r"[.!?] +"
_INDEXED_TEMPLATES_TYPE = (
    "array<struct<licence: string, size: int, bigrams: array<string>>>"
)
_RUNS_TYPE = "array<struct<first: int, bigrams: array<string>, known: array<bigint>, known_before: int>>"
_MATCHES_TYPE = "array<struct<misfit: double, licence: string, margin: double, shared: array<bigint>, first: int, last: int>>"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Match every run of consecutive sentences or lines in ``text`` against the licence templates.

    Case, punctuation, the spelling of "licence" and dated copyright marks are ignored. The end of a copyright
    holder's name cannot be detected, so a passage may start at any word in the rest of a copyright line. A
    passage matches its best template if the score is at least ``threshold``, unless stronger overlapping
    matches cover most of its shared bigrams. Adds or replaces these columns:

    - ``licence`` and ``dice``: the match with the most shared bigrams, or nulls. Ties go to the first identifier;
    - ``licences``: the sorted identifiers of all matches in the document, to expose conflicting licences.

    Preserves all rows and requires no shuffle. Null, empty and one-word texts never match. The
    templates default to ``build_standard_templates()`` and are embedded in the query plan.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    indexed_templates = _index_templates(
        docs.sparkSession,
        build_standard_templates() if templates is None else templates,
    )
    vocabulary = sorted(
        {bigram for template in indexed_templates for bigram in template["bigrams"]}
    )
    all_sentences = _let(
        _split_lines(_normalise_text(sanitize_text())),
        lambda lines: _split_sentences(lines, vocabulary),
    )
    matches = _let(
        all_sentences,
        lambda sentences: _find_matches(
            sentences, indexed_templates, vocabulary, threshold
        ),
    )
    return with_struct_fields(
        docs,
        _let(_deduplicate_matches(matches), _summarise_matches),
        ["licence", "dice", "licences"],
    )


def _find_matches(
    sentences: Column, templates: list[dict], vocabulary: list[str], threshold: float
) -> Column:
    """Find a document's matching passages, after pruning templates by the document-level score bound."""
    prefilter_bigrams = sorted(
        {
            bigram
            for template in templates
            for bigram in _select_prefilter_bigrams(template["bigrams"], threshold)
        }
    )
    all_templates = from_json(lit(json.dumps(templates)), _INDEXED_TEMPLATES_TYPE)

    def match_templates(known_bigrams: Column) -> Column:
        def can_reach_threshold(template: Column) -> Column:
            n_shared = F.size(array_intersect(known_bigrams, template.bigrams))
            return _let(
                n_shared,
                lambda max_shared: _dice_coefficient(
                    max_shared, max_shared, template["size"]
                )
                >= threshold,
            )

        def search(candidates: Column) -> Column:
            return when(
                F.size(candidates) > 0,
                _sweep(sentences, known_bigrams, candidates, threshold),
            )

        candidates = transform(
            F.filter(all_templates, can_reach_threshold),
            lambda template: template.withField(
                "bigrams", _bigram_indices(template.bigrams, known_bigrams)
            ),
        )
        return when(
            exists(known_bigrams, lambda bigram: bigram.isin(prefilter_bigrams)),
            _let(candidates, search),
        )

    known_bigrams = array_distinct(
        F.filter(
            _pairs(flatten(sentences.words)), lambda bigram: bigram.isin(vocabulary)
        )
    )
    return coalesce(_let(known_bigrams, match_templates), _empty_array(_MATCHES_TYPE))


def _select_prefilter_bigrams(bigrams: list[str], threshold: float) -> list[str]:
    """Select enough bigrams that any match must contain one. Prefer the longest, which are the rarest in prose."""
    size = len(bigrams)
    min_shared = next(
        n_shared
        for n_shared in range(1, size + 1)
        if _dice_coefficient(n_shared, n_shared, size) >= threshold
    )
    return sorted(bigrams, key=len)[min_shared - 1 :]


def _sweep(
    sentences: Column, known_bigrams: Column, templates: Column, threshold: float
) -> Column:
    """Match all runs of sentences in a single pass, extending the active runs one sentence at a time.

    A run is pruned once it has too many out-of-vocabulary bigrams to match any template, or no more known
    bigrams than the next shorter run. It is scored only after gaining a known bigram, since nothing else
    can raise its score.
    """
    max_size = array_max(templates["size"])

    def make_run(
        first_index: Column,
        bigrams: Column,
        known_indices: Column,
        n_known_before: Column,
    ) -> Column:
        return struct(
            first_index.alias("first"),
            bigrams.alias("bigrams"),
            known_indices.alias("known"),
            n_known_before.alias("known_before"),
        )

    def advance(state: Column, index: Column) -> Column:
        def start_run(bigrams: Column) -> Column:
            return make_run(
                index, bigrams, _bigram_indices(bigrams, known_bigrams), lit(0)
            )

        def extend_run(run: Column, step: Column) -> Column:
            bigrams = array_union(run.bigrams, step.bigrams)
            known_indices = array_union(run.known, step.known)
            return make_run(run.first, bigrams, known_indices, F.size(run.known))

        def prune_runs(runs: Column) -> Column:
            def is_viable(run: Column, run_index: Column) -> Column:
                n_unknown = F.size(run.bigrams) - F.size(run.known)
                has_more_known = F.size(run.known) > coalesce(
                    F.size(get(runs, run_index + 1).known), lit(-1)
                )
                return has_more_known & (
                    _dice_coefficient(max_size, max_size + n_unknown, max_size)
                    >= threshold
                )

            return F.filter(runs, is_viable)

        words = sentences[index].words
        in_copyright_line = sentences[index].after_mark
        with_previous_word = array_compact(
            array_prepend(words, element_at(get(sentences, index - 1).words, -1))
        )
        extension = _let(_distinct_bigrams(with_previous_word), start_run)
        extended_runs = _let(
            extension,
            lambda step: transform(state.runs, lambda run: extend_run(run, step)),
        )
        initial_bigram_sets = when(
            in_copyright_line, _suffix_bigram_sets(words, 2 * max_size / threshold)
        ).otherwise(array(_distinct_bigrams(words)))
        runs = _let(
            concat(extended_runs, transform(initial_bigram_sets, start_run)), prune_runs
        )
        return struct(
            runs.alias("runs"),
            index.alias("last"),
            append_new_matches(state).alias("matches"),
        )

    def append_new_matches(state: Column) -> Column:
        runs_to_score = F.filter(
            state.runs, lambda run: F.size(run.known) > run.known_before
        )
        best_matches = transform(
            runs_to_score,
            lambda run: _find_best_match(run, state.last, templates, threshold),
        )
        return concat(
            state.matches,
            F.filter(best_matches, lambda match: -match.misfit >= threshold),
        )

    initial_state = struct(
        _empty_array(_RUNS_TYPE).alias("runs"),
        lit(0).alias("last"),
        _empty_array(_MATCHES_TYPE).alias("matches"),
    )
    return aggregate(
        sequence(lit(0), F.size(sentences) - 1),
        initial_state,
        advance,
        append_new_matches,
    )


def _find_best_match(
    run: Column, last_index: Column, templates: Column, threshold: float
) -> Column:
    """Return a run's best match among the templates that pass the score bound, or null if none do.

    ``misfit`` is the negated score, and ``margin`` is the number of bigrams by which it exceeds the threshold.
    """
    run_size = F.size(run.bigrams)

    def can_reach_threshold(template: Column) -> Column:
        return (
            _dice_coefficient(
                least(F.size(run.known), F.size(template.bigrams)),
                run_size,
                template["size"],
            )
            >= threshold
        )

    def score_template(template: Column) -> Column:
        def build_match(shared_bigrams: Column) -> Column:
            score = _dice_coefficient(
                F.size(shared_bigrams), run_size, template["size"]
            )
            return struct(
                (-score).alias("misfit"),
                template.licence.alias("licence"),
                ((score - threshold) * (run_size + template["size"]) / 2).alias(
                    "margin"
                ),
                shared_bigrams.alias("shared"),
                run.first.alias("first"),
                last_index.alias("last"),
            )

        return _let(array_intersect(run.known, template.bigrams), build_match)

    return array_min(
        transform(F.filter(templates, can_reach_threshold), score_template)
    )


def _deduplicate_matches(matches: Column) -> Column:
    """Sort matches by descending margin and drop those mostly covered by higher-ranked overlapping matches.

    For example, the first two clauses of a three-clause licence are not reported as a second licence,
    but a separate notice between them is.
    """

    def with_sort_key(match: Column) -> Column:
        return struct(
            (-match.margin).alias("rank"),
            (-F.size(match.shared)).alias("tie"),
            match.alias("match"),
        )

    def append_unless_duplicate(accepted: Column, match: Column) -> Column:
        overlapping = F.filter(
            accepted,
            lambda other: (other.last >= match.first) & (other.first <= match.last),
        )
        n_covered = F.size(array_intersect(match.shared, flatten(overlapping.shared)))
        return when(2 * n_covered > F.size(match.shared), accepted).otherwise(
            array_append(accepted, match)
        )

    return aggregate(
        sort_array(transform(matches, with_sort_key)).match,
        _empty_array(_MATCHES_TYPE),
        append_unless_duplicate,
    )


def _summarise_matches(matches: Column) -> Column:
    best = array_min(
        transform(
            matches, lambda match: struct(-F.size(match.shared), match.alias("match"))
        )
    ).match
    licences = array_sort(array_distinct(matches.licence))
    return struct(
        best.licence.alias("licence"),
        (-best.misfit).alias("dice"),
        licences.alias("licences"),
    )


def _index_templates(spark: SparkSession, templates: Sequence[Template]) -> list[dict]:
    """Compute each template's bigrams with the same Spark expressions that are applied to documents."""
    template_array = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    templates_df = spark.range(1, numPartitions=1).select(
        explode(template_array).alias("template")
    )
    template = col("template")
    bigrams = _distinct_bigrams(_words(_normalise_text(template[1])))
    rows = templates_df.select(
        template[0].alias("licence"), bigrams.alias("bigrams")
    ).collect()
    return [{**row.asDict(), "size": len(row.bigrams)} for row in rows if row.bigrams]


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, unify the spelling of "licence", and replace dated copyright marks with © on a new line."""
    lowercased = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_replace(lowercased, _DATED_COPYRIGHT_PATTERN, "\n©")


def _split_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))


def _split_sentences(lines: Column, vocabulary: list[str]) -> Column:
    """Split lines into sentence structs of ``words`` and ``after_mark``, which is true in a copyright line.

    A copyright line is dropped only if none of its words is part of a template bigram.
    """
    vocabulary_array = from_json(lit(json.dumps(vocabulary)), "array<string>")

    def split_line(line: Column, index: Column) -> Column:
        is_copyright_line = line.startswith("©")
        next_word = get(_words(get(lines, index + 1)), 0)
        has_known_bigram = (
            F.size(
                array_intersect(
                    vocabulary_array, _pairs(array_append(_words(line), next_word))
                )
            )
            > 0
        )
        word_lists = F.filter(
            transform(split(line, _SENTENCE_END_PATTERN), _words),
            lambda words: F.size(words) > 0,
        )
        sentences = transform(
            word_lists,
            lambda words: struct(
                words.alias("words"), is_copyright_line.alias("after_mark")
            ),
        )
        return when(~is_copyright_line | has_known_bigram, sentences)

    return flatten(array_compact(transform(lines, split_line)))


def _suffix_bigram_sets(words: Column, max_size: Column) -> Column:
    """Return the distinct bigram sets of the suffixes of ``words``, up to ``max_size`` bigrams each, largest first."""

    def build_suffix_sets(reversed_bigrams: Column) -> Column:
        sizes = sequence(least(F.size(reversed_bigrams), max_size).cast("int"), lit(0))
        return transform(sizes, lambda size: F.slice(reversed_bigrams, 1, size))

    return _let(array_distinct(reverse(_pairs(words))), build_suffix_sets)


def _words(text: Column) -> Column:
    return array_remove(split(text, _NON_WORD_PATTERN), "")


def _pairs(words: Column) -> Column:
    """Return the word bigrams in order, including duplicates."""

    def build_bigrams(words: Column) -> Column:
        leading_words = F.slice(words, 1, greatest(F.size(words) - 1, lit(0)))
        return transform(
            leading_words,
            lambda word, index: concat(word, lit(" "), get(words, index + 1)),
        )

    return _let(words, build_bigrams)


def _distinct_bigrams(words: Column) -> Column:
    return array_distinct(_pairs(words))


def _bigram_indices(bigrams: Column, known_bigrams: Column) -> Column:
    """Return the positions of the bigrams found in ``known_bigrams``. Integers are cheaper to store and compare."""
    return transform(
        array_intersect(bigrams, known_bigrams),
        lambda bigram: array_position(known_bigrams, bigram),
    )


def _dice_coefficient(
    n_shared: Column | int, size: Column | int, other_size: Column | int
) -> Column | float:
    return 2 * n_shared / (size + other_size)


def _empty_array(array_type: str) -> Column:
    return array().cast(array_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), body)[0]
