"""Helpers for building SQL expressions over arrays within a single row."""

_PREFIX_SUM_CHUNK_SIZE = 128


def let(body: str, **bindings: str) -> str:
    """Return SQL for ``body`` with named bindings, each evaluated once per row and visible to later bindings.

    A regular column is not enough: Spark inlines its expression into filters and lambda functions,
    where it is re-evaluated for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def _scan(array_expr: str) -> str:
    append_expr = "array_append(sums, number + coalesce(try_element_at(sums, -1), 0))"
    return f"aggregate({array_expr}, cast(array() AS array<int>), (sums, number) -> {append_expr})"


def cumulative_sum(array_expr: str) -> str:
    """Return SQL for the prefix sums of a non-empty integer array, chunked because each append copies the array."""
    chunk_sums = _scan(f"slice(terms, head, {_PREFIX_SUM_CHUNK_SIZE})")
    return let(
        "flatten(transform(runs, (run, place) -> transform(run, part -> part + reached[place] - element_at(run, -1))))",
        terms=array_expr,
        runs=f"transform(sequence(1, size(terms), {_PREFIX_SUM_CHUNK_SIZE}), head -> {chunk_sums})",
        reached=_scan("transform(runs, run -> element_at(run, -1))"),
    )
