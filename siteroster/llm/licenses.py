"""Detect licence texts and notices using the Dice coefficient of their word bigrams.

A licence is often a small part of a document, wrapped over lines or split into paragraphs. Each
text is therefore segmented at sentence and line boundaries, and every run of consecutive segments
is a candidate passage. ``license_runs`` matches these to templates without an exhaustive search.

Two sets reach a coefficient of t only if their overlap is at least t / (2 - t) of each. Templates
are therefore prefiltered by overlap and required bigrams for each document, and by size for each
passage. Bigrams are compared by their 64-bit hashes.
"""

import json
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroster.llm.columns import bind, or_empty, pack_row, struct_of, unpack_row
from siteroster.llm.license_runs import (
    has_bigram,
    min_overlap_ratio,
    matching_runs,
    search_window,
)
from siteroster.llm.license_texts import TEMPLATES, Template

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Line and sentence boundaries. A segment includes its leading boundary and ends at the next one.
_BOUNDARY_PATTERN = r"\n|[.!?] (?=\p{Lu})"
_SEGMENT_PATTERN = r"(?s).(?:[^\n.!?]++|[.!?](?! \p{Lu}))*+"
_BIGRAMS_PER_SLOT = 2
_TEMPLATES_TYPE = (
    "array<struct<license string, size int, slots array<array<long>>, "
    "naming array<long>, unless array<long>>>"
)
_RETAINED_RUNS_TYPE = "array<struct<start int, loss double, stop int, template int>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id, license, dice, passage, licenses`` for every row, without a shuffle.

    A passage matches the most similar template whose required bigrams it contains, provided the
    score reaches ``threshold``. ``licenses`` is the sorted list of all detected licences. The other
    columns describe the match with the most shared bigrams; ties are broken by higher similarity,
    then by licence and passage in ascending order.

    When matches overlap, the one that exceeds the threshold by the most bigrams wins. Another is
    kept only if the winning template lacks some of its required bigrams. The first clauses of a
    three-clause BSD licence are thus not reported as a separate licence, but a notice between its
    clauses is. Text around a passage is not interpreted, so added restrictions are not detected.

    Rows with no match, including null and empty texts, get an empty list and nulls in the other
    match columns. Texts are never truncated. Duplicate rows and null ids are scanned like any other
    row, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    hashed_templates = _hash_templates(documents.sparkSession, templates)
    text = or_empty()

    def scan(bigrams: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            matches = bind(
                _segment_text(text, bigrams),
                lambda segmented: _find_matches(segmented, candidates, threshold),
            )
            return F.when(F.size(candidates) > 0, matches).otherwise(F.array())

        return bind(
            _candidate_templates(bigrams, hashed_templates, threshold), match_candidates
        )

    matches = bind(bind(_words(text), _bigrams), scan)
    best_match = F.array_min("matches")
    scanned_df = documents.select(
        pack_row(carry), matches.alias("matches")
    ).withColumns(
        {
            "license": best_match["license"],
            "dice": -best_match["distance"],
            "passage": best_match["passage"],
            "licenses": F.sort_array(F.array_distinct("matches.license")),
        }
    )
    return unpack_row(scanned_df, "license", "dice", "passage", "licenses")


def _words(text: Column) -> Column:
    """Tokenise text into lower-case words, dropping punctuation and normalising licence/license."""
    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalised, F.lit(_WORD_PATTERN), 0)


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(next_words, lambda next_word, i: F.xxhash64(words[i], next_word))


def _hash_templates(spark: SparkSession, templates: Sequence[Template]) -> list[dict]:
    """Hash the templates' bigrams with the same Spark expressions used for the documents."""

    def distinct_bigrams(phrases: Column) -> Column:
        per_phrase = F.transform(phrases, lambda phrase: bind(_words(phrase), _bigrams))
        return F.array_distinct(F.flatten(per_phrase))

    phrases_json = json.dumps(
        [([template.text], template.naming, template.unless) for template in templates]
    )
    parsed = F.from_json(F.lit(phrases_json), "array<array<array<string>>>")
    hashes_json = F.to_json(
        F.transform(parsed, lambda fields: F.transform(fields, distinct_bigrams))
    )
    hashes = json.loads(
        spark.range(0, 1, numPartitions=1).select(hashes_json).first()[0]
    )
    hashed_templates = []
    for template, (bigrams, required, excluded) in zip(templates, hashes, strict=True):
        if not bigrams or set(required) - set(bigrams) or set(excluded) & set(bigrams):
            raise ValueError(
                f"a wording of {template.license} lacks its name, or denies itself"
            )
        slots = [[] for _ in range(0, len(bigrams), _BIGRAMS_PER_SLOT)]
        for bigram in bigrams:
            slots[bigram % len(slots)].append(bigram)
        fields = {
            "size": len(bigrams),
            "slots": slots,
            "naming": required,
            "unless": excluded,
        }
        hashed_templates.append({"license": template.license} | fields)
    return hashed_templates


def _candidate_templates(
    bigrams: Column, hashed_templates: list[dict], threshold: float
) -> Column:
    """Return each ``template`` that passes the bigram prefilters, with its search ``window``."""
    required = sorted(
        {bigram for template in hashed_templates for bigram in template["naming"]}
    )
    templates = F.from_json(F.lit(json.dumps(hashed_templates)), _TEMPLATES_TYPE)

    def has_min_overlap(candidate: Column) -> Column:
        template = candidate["template"]
        window = candidate["window"]
        shared = F.filter(
            F.array_distinct(window["grams"]),
            lambda bigram: has_bigram(template, bigram),
        )
        return F.size(shared) >= template["size"] * min_overlap_ratio(threshold)

    eligible_templates = bind(
        F.array_distinct(F.filter(bigrams, lambda bigram: bigram.isin(required))),
        lambda present: F.filter(
            templates, lambda template: _has_required_bigrams(template, present)
        ),
    )
    candidates = F.transform(
        eligible_templates,
        lambda template: struct_of(
            template=template, window=search_window(bigrams, template, threshold)
        ),
    )
    return F.filter(candidates, has_min_overlap)


def _has_required_bigrams(template: Column, bigrams: Column) -> Column:
    return F.forall(
        template["naming"], lambda bigram: F.array_contains(bigrams, bigram)
    )


def _segment_text(text: Column, bigrams: Column) -> Column:
    """Split text into segments at line and sentence boundaries.

    Returns a struct of the bigrams (``grams``), the segments (``pieces``), each word's segment
    index (``piece_of``) and the word offsets of the segment boundaries (``cuts``).
    """

    def build_struct(segments: Column, segment_ids: Column) -> Column:
        boundaries = F.filter(
            F.sequence(F.lit(0), F.size(segment_ids)),
            lambda i: ~F.get(segment_ids, i).eqNullSafe(F.get(segment_ids, i - 1)),
        )
        return struct_of(
            grams=bigrams, pieces=segments, piece_of=segment_ids, cuts=boundaries
        )

    def index_words(segments: Column) -> Column:
        nested_ids = F.transform(
            segments, lambda segment, i: F.array_repeat(i, F.size(_words(segment)))
        )
        return bind(
            F.flatten(nested_ids),
            lambda segment_ids: build_struct(segments, segment_ids),
        )

    return bind(F.regexp_extract_all(text, F.lit(_SEGMENT_PATTERN), 0), index_words)


def _find_matches(segmented: Column, candidates: Column, threshold: float) -> Column:
    """Return the passages left after overlap resolution, each with its closest template."""

    def find_runs(candidate: Column, template_index: Column) -> Column:
        def tag_run(run: Column) -> Column:
            start, stop = run["start"], run["stop"]
            return struct_of(
                start=start, loss=-run["gain"], stop=stop, template=template_index
            )

        runs = matching_runs(
            candidate["window"], segmented["cuts"], candidate["template"], threshold
        )
        return F.transform(runs, tag_run)

    templates = candidates["template"]
    sorted_runs = F.sort_array(F.flatten(F.transform(candidates, find_runs)))
    retained_runs = F.aggregate(
        sorted_runs,
        F.array().cast(_RETAINED_RUNS_TYPE),
        lambda acc, run: _resolve_overlap(acc, run, templates),
    )
    return F.transform(
        retained_runs,
        lambda run: _closest_template(segmented, run, templates, threshold),
    )


def _resolve_overlap(retained_runs: Column, run: Column, templates: Column) -> Column:
    """Add a run unless an earlier one suppresses it, dropping any runs that it suppresses.

    When a run is added, only the best of the runs that ended before it is kept for each template.
    """

    def is_better(left: Column, right: Column) -> Column:
        sort_keys = (
            F.struct(side["loss"], side["start"], side["template"])
            for side in (left, right)
        )
        return operator.lt(*sort_keys)

    def suppresses(left: Column, right: Column) -> Column:
        overlaps = (left["start"] < right["stop"]) & (right["start"] < left["stop"])
        template = templates[left["template"]]
        required = templates[right["template"]]["naming"]
        has_required = F.forall(required, lambda bigram: has_bigram(template, bigram))
        return overlaps & is_better(left, right) & has_required

    def should_retain(previous: Column) -> Column:
        def supersedes(other: Column) -> Column:
            both_ended = F.greatest(other["stop"], previous["stop"]) <= run["start"]
            return (
                (other["template"] == previous["template"])
                & both_ended
                & is_better(other, previous)
            )

        return ~suppresses(run, previous) & ~F.exists(retained_runs, supersedes)

    updated_runs = F.concat(F.filter(retained_runs, should_retain), F.array(run))
    return F.when(
        F.exists(retained_runs, lambda previous: suppresses(previous, run)),
        retained_runs,
    ).otherwise(updated_runs)


def _closest_template(
    segmented: Column, run: Column, templates: Column, threshold: float
) -> Column:
    """Return a run's passage and closest template as a struct that sorts the best match first."""
    segment_bounds = (
        segmented["piece_of"][word_index]
        for word_index in (run["start"], run["stop"] - 1)
    )
    segments = F.transform(
        F.sequence(*segment_bounds), lambda i: segmented["pieces"][i]
    )
    passage = F.regexp_replace(
        F.array_join(segments, ""), f"^(?:{_BOUNDARY_PATTERN})", ""
    )

    def find_closest(passage_bigrams: Column) -> Column:
        size = F.size(passage_bigrams)
        ratio = min_overlap_ratio(threshold)

        def is_eligible(template: Column) -> Column:
            size_in_range = template["size"].between(size * ratio, size / ratio)
            return (
                size_in_range
                & _has_required_bigrams(template, passage_bigrams)
                & ~F.arrays_overlap(template["unless"], passage_bigrams)
            )

        def score_template(template: Column) -> Column:
            shared_count = F.size(
                F.filter(passage_bigrams, lambda bigram: has_bigram(template, bigram))
            )
            dice = 2 * shared_count / (size + template["size"])
            return struct_of(
                distance=-dice, license=template["license"], shared=shared_count
            )

        return F.array_min(
            F.transform(F.filter(templates, is_eligible), score_template)
        )

    def to_sortable_match(match: Column) -> Column:
        fields = {name: match[name] for name in ("distance", "license")}
        return struct_of(shortness=-match["shared"], **fields, passage=passage)

    bigrams = F.slice(
        segmented["grams"], run["start"] + 1, run["stop"] - run["start"] - 1
    )
    return bind(bind(F.array_distinct(bigrams), find_closest), to_sortable_match)
