"""Find the passages of a text that match a licence template, in a single pass.

A text is represented by its bigram ids and its cut points: the indices of the words that start a
sentence or line, plus the total word count. A run spans two cut points and covers the bigrams from
``start`` up to, but excluding, ``stop - 1``. A bigram is new to a run if its previous occurrence is
before the run's start, so distinct bigrams can be tracked with running counts alone.

Extending a run with only template bigrams never lowers its score, and neither does trimming a
segment that has none. Only the remaining cut points are candidate starts and stops, so a verbatim
licence has just one of each. A run is pruned once it has too many bigrams for the template's size,
or shares no more bigrams with the template than a later run. None of these rules drops a match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteroster.llm.columns import bind, struct_of

_COUNT_FIELDS = ("shared", "foreign", "named", "denied")
_RUNS_TYPE = (
    f"array<struct<start int, {', '.join(f'{name} int' for name in _COUNT_FIELDS)}>>"
)
_MATCHES_TYPE = "array<struct<gain double, start int, stop int>>"


def has_bigram(template: Column, gram: Column) -> Column:
    """Check whether a template contains a bigram. ``slots`` buckets the ids modulo its size."""
    slots = template["slots"]
    return F.array_contains(slots[F.pmod(gram, F.size(slots))], gram)


def min_overlap_ratio(threshold: float) -> float:
    """Return the minimum fraction of each set that must overlap to reach this Dice coefficient."""
    # Lowered slightly so that a coefficient exactly at the threshold is not pruned.
    return threshold / (2 - threshold) * (1 - 1e-9)


def search_window(grams: Column, template: Column, threshold: float) -> Column:
    """Return the ``offset`` and ``grams`` of the slice that contains every match of a template.

    The text must contain the template's required (``naming``) bigrams. Every match includes all of
    them, and the size bound limits how far it can extend beyond them.
    """
    max_distinct = F.floor(template["size"] / min_overlap_ratio(threshold)).cast("int")

    def find_window_end(forward: Column, backward: Column) -> Column:
        """Count the bigrams, in ``forward`` order, before the first one past the size bound."""
        distances = F.transform(
            template["naming"], lambda gram: F.array_position(backward, gram)
        )

        def count_excess(tail: Column) -> Column:
            first_excess_pos = F.array_position(
                tail, F.get(F.array_distinct(tail), max_distinct)
            )
            return F.size(tail) - first_excess_pos + 1

        tail = bind(
            F.array_max(distances).cast("int"), lambda n: F.slice(forward, -n, n)
        )
        return (F.size(grams) - F.coalesce(bind(tail, count_excess), F.lit(0))).cast(
            "int"
        )

    def build_window(reversed_grams: Column) -> Column:
        def slice_from(offset: Column) -> Column:
            length = F.greatest(
                find_window_end(grams, reversed_grams) - offset, F.lit(0)
            )
            return struct_of(offset=offset, grams=F.slice(grams, offset + 1, length))

        return bind(F.size(grams) - find_window_end(reversed_grams, grams), slice_from)

    return bind(F.reverse(grams), build_window)


def matching_runs(
    window: Column, cuts: Column, template: Column, threshold: float
) -> Column:
    """Return ``gain, start, stop`` for each matching run, resolving overlaps by highest gain.

    The gain is twice the number of shared bigrams in excess of what the threshold requires.
    """
    grams, offset = window["grams"], window["offset"]
    window_cuts = F.filter(
        cuts, lambda pos: pos.between(offset, offset + F.size(grams) + 1)
    )
    initial_state = struct_of(
        at=F.lit(0),
        runs=F.array().cast(_RUNS_TYPE),
        matches=F.array().cast(_MATCHES_TYPE),
    )

    def scan(hits: Column, previous: Column) -> Column:
        def process_cut(state: Column, cut: Column) -> Column:
            segment = _segment_positions(
                grams, template, hits, state["at"] - 1, cut["at"] - 1
            )
            extended = bind(
                segment,
                lambda positions: _extend_runs(state["runs"], positions, previous),
            )
            open_runs = bind(
                extended, lambda runs: _prune_runs(runs, template, threshold)
            )
            runs = F.when(F.size(state["runs"]) > 0, open_runs).otherwise(state["runs"])
            return bind(
                runs,
                lambda runs: _advance_state(
                    cut, runs, state["matches"], template, threshold
                ),
            )

        relative_cuts = F.transform(window_cuts, lambda pos: pos - offset)
        candidates = bind(
            relative_cuts, lambda positions: _candidate_cuts(positions, hits)
        )
        return F.aggregate(candidates, initial_state, process_cut)["matches"]

    def to_text_positions(run: Column) -> Column:
        return struct_of(
            gain=run["gain"], start=run["start"] + offset, stop=run["stop"] + offset
        )

    hits = F.transform(grams, lambda gram: has_bigram(template, gram))
    scan_inputs = struct_of(hits=hits, previous=_previous_occurrences(grams))
    return F.transform(
        bind(scan_inputs, lambda args: scan(args["hits"], args["previous"])),
        to_text_positions,
    )


def _previous_occurrences(grams: Column) -> Column:
    """Return the position of each bigram's previous occurrence, or -1 if there is none.

    Both sorts use integers with a position packed into the low bits, as structs sort much slower.
    """

    def find_previous(radix: Column) -> Column:
        def link_occurrences(sorted_keys: Column) -> Column:
            def encode_link(key: Column, index: Column) -> Column:
                previous_key = F.get(sorted_keys, index - 1)
                is_same_gram = previous_key.bitwiseAND(-radix) == key.bitwiseAND(-radix)
                previous_pos = F.when(
                    is_same_gram, F.pmod(previous_key, radix)
                ).otherwise(-1)
                return F.pmod(key, radix) * radix + previous_pos + 1

            return F.sort_array(F.transform(sorted_keys, encode_link))

        packed_keys = F.transform(
            grams, lambda gram, pos: gram.bitwiseAND(-radix) + pos
        )
        return F.transform(
            bind(F.sort_array(packed_keys), link_occurrences),
            lambda link: link % radix - 1,
        )

    position_bits = F.length(F.bin(F.size(grams)))
    return bind(
        F.call_function("shiftleft", F.lit(1).cast("long"), position_bits),
        find_previous,
    )


def _index_range(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def _candidate_cuts(cuts: Column, hits: Column) -> Column:
    """Return ``at, starts, stops`` for the cut points where an optimal run can start or stop."""

    def segment_has(is_hit: bool, index: Column, shift: int) -> Column:
        """Check whether the segment at ``index`` contains a hit (or a miss, if not ``is_hit``).

        Includes the bigram crossing the segment's end if ``shift`` is 0, or its start if it is 1.
        """
        start = F.get(cuts, index) - shift
        stop = F.get(cuts, index + 1) - shift
        return F.exists(
            _index_range(start, stop), lambda pos: F.get(hits, pos).eqNullSafe(is_hit)
        )

    def classify_cut(pos: Column, index: Column) -> Column:
        is_first = index == 0
        is_last = index == F.size(cuts) - 1
        return struct_of(
            at=pos,
            starts=segment_has(True, index, 0)
            & (is_first | segment_has(False, index - 1, 0)),
            stops=segment_has(True, index - 1, 1)
            & (is_last | segment_has(False, index, 1)),
        )

    return F.filter(
        F.transform(cuts, classify_cut), lambda cut: cut["starts"] | cut["stops"]
    )


def _segment_positions(
    grams: Column, template: Column, hits: Column, start: Column, stop: Column
) -> Column:
    """Group the positions in ``[start, stop)`` by the run counts they can contribute to."""

    def classify_positions(positions: Column) -> Column:
        def filter_by_field(field: str) -> Column:
            return F.filter(
                positions, lambda pos: F.array_contains(template[field], grams[pos])
            )

        return struct_of(
            shared=F.filter(positions, lambda pos: hits[pos]),
            foreign=F.filter(positions, lambda pos: ~hits[pos]),
            named=filter_by_field("naming"),
            denied=filter_by_field("unless"),
        )

    return bind(_index_range(F.greatest(start, F.lit(0)), stop), classify_positions)


def _extend_runs(runs: Column, positions: Column, previous: Column) -> Column:
    def extend_run(run: Column) -> Column:
        def is_new(pos: Column) -> Column:
            return (previous[pos] < run["start"]) & (pos >= run["start"])

        counts = {
            name: run[name] + F.size(F.filter(positions[name], is_new))
            for name in _COUNT_FIELDS
        }
        return struct_of(start=run["start"], **counts)

    return F.transform(runs, extend_run)


def _prune_runs(runs: Column, template: Column, threshold: float) -> Column:
    def is_viable(run: Column, index: Column) -> Column:
        within_size_bound = (run["foreign"] + template["size"]) * min_overlap_ratio(
            threshold
        ) <= template["size"]
        shares_more_than_next = ~run["shared"].eqNullSafe(
            F.get(runs, index + 1)["shared"]
        )
        return within_size_bound & shares_more_than_next & (run["denied"] == 0)

    return F.filter(runs, is_viable)


def _advance_state(
    cut: Column, runs: Column, matches: Column, template: Column, threshold: float
) -> Column:
    """Return the state after a cut, recording the best match ending there and opening any new run."""

    def to_match(run: Column) -> Column:
        total = run["shared"] + run["foreign"] + template["size"]
        has_required_bigrams = run["named"] == F.size(template["naming"])
        is_match = (2 * run["shared"] / total >= threshold) & has_required_bigrams
        # Raised slightly so that ties exactly at the threshold go to the longer match.
        gain = 2 * run["shared"] - (threshold - 1e-6) * total
        return F.when(
            is_match, struct_of(gain=gain, start=run["start"], stop=cut["at"])
        )

    def record_match(best: Column) -> Column:
        last = F.try_element_at(matches, F.lit(-1))
        without_overlap = F.when(
            last["stop"] > best["start"], F.slice(matches, 1, F.size(matches) - 1)
        )
        should_skip = F.isnull(best) | (
            (last["stop"] > best["start"]) & (last["gain"] >= best["gain"])
        )
        return F.when(should_skip, matches).otherwise(
            F.concat(without_overlap.otherwise(matches), F.array(best))
        )

    new_run = F.array(
        struct_of(start=cut["at"], **dict.fromkeys(_COUNT_FIELDS, F.lit(0)))
    )
    best = F.when(cut["stops"], F.array_max(F.transform(runs, to_match)))
    return struct_of(
        at=cut["at"],
        runs=F.when(cut["starts"], F.concat(runs, new_run)).otherwise(runs),
        matches=bind(best, record_match),
    )
