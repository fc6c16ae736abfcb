"""Process a table of submitted training requests."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from understory.functions.batches import small_frame
from understory.operators.centers import Model
from understory.operators.centroids import compute_assignment_costs
from understory.operators.features import deduplicate_points
from understory.operators.kmeans import KMeansRun, score
from understory.operators.nearest import with_nearest_center
from understory.operators.sampling import InitialCenters, sample_initial_centers
from understory.operators.sizing import max_broadcast_vectors
from understory.operators.table_kmeans import TableKMeansRun
from understory.operators.training import train_runs
from understory.settings import TrainingSettings
from understory.sources.models import save_centers
from understory.workspace import checkpoint, materialize_pages

# Requests in a page share training passes. Each page is materialized before the next is read.
REQUESTS_PER_PAGE = 1_000
RUNS_PER_PAGE = 16

OUTCOME_SCHEMA = (
    "run_id long, accepted boolean, refusal string, start_ids array<long>, "
    "centers array<array<double>>, sizes array<long>, iterations int, cost double"
)

# Maps each ``run_id`` to its validated settings or its validation error message.
RequestPage = dict[int, TrainingSettings | str]


class TrainingResult(NamedTuple):
    """A trained model and its values for the outcome columns from ``start_ids`` onward.

    If the model is a DataFrame, ``figures`` is a single-row DataFrame instead of a tuple.
    """

    model: Model
    figures: tuple | DataFrame


def train_requests(
    requests: DataFrame, points: DataFrame, width: int, models_dir: str
) -> DataFrame:
    """Return one outcome per ``run_id``: the trained model, or a validation error in ``refusal``.

    The other columns of ``requests`` match the fields of :class:`TrainingSettings`, with null
    selecting the default. ``points`` must have ``id`` and ``shard`` columns. Each model is saved in
    ``models_dir`` under its ``run_id``, overwriting any existing one. There is no limit on the
    number of requests or centers, but each outcome holds all of its model's centers in one row.
    """
    spark = points.sparkSession
    distinct_points = checkpoint(deduplicate_points(points, width))

    def process_page(page: RequestPage) -> DataFrame:
        unique_settings = list(dict.fromkeys(_get_accepted_requests(page)))
        rows = []
        outcome_dfs = []
        results = (
            dict(
                zip(
                    unique_settings,
                    _train(unique_settings, points, distinct_points, width),
                )
            )
            if unique_settings
            else {}
        )
        for run_id, request in page.items():
            if request not in results:
                rows.append((run_id, False, request))
                continue
            model, summary = results[request]
            save_centers(spark, model, f"{models_dir}/{run_id}")
            if isinstance(summary, DataFrame):
                outcome_dfs.append(
                    summary.select(F.lit(run_id), F.lit(True), F.lit(None), "*")
                )
            else:
                rows.append((run_id, True, None, *summary))
        return reduce(
            lambda a, b: a.union(b),
            outcome_dfs,
            small_frame(spark, rows, OUTCOME_SCHEMA),
        )

    pages = _paginate_requests(requests, points.count(), max_broadcast_vectors(width))
    return materialize_pages(
        map(process_page, pages), small_frame(spark, [], OUTCOME_SCHEMA)
    )


def _paginate_requests(
    requests: DataFrame, total: int, max_centers: int
) -> Iterator[RequestPage]:
    """Yield pages of validated requests, sorted so that identical requests are adjacent.

    A request for more than ``max_centers`` centers is the only run in its page.
    """
    page: RequestPage = {}
    for request in requests.orderBy(requests.drop("run_id").columns).toLocalIterator():
        entry = {request.run_id: _validate_request(request.asDict(), total)}
        runs = _get_accepted_requests(page | entry)
        exceeds_limits = (
            len(set(runs)) > RUNS_PER_PAGE or sum(run.k for run in runs) > max_centers
        )
        if page and (exceeds_limits or len(page) == REQUESTS_PER_PAGE):
            yield page
            page = {}
        page |= entry
    if page:
        yield page


def _get_accepted_requests(page: RequestPage) -> list[TrainingSettings]:
    return [
        request for request in page.values() if isinstance(request, TrainingSettings)
    ]


def _validate_request(request: dict, total: int) -> TrainingSettings | str:
    del request["run_id"]
    overrides = {name: value for name, value in request.items() if value is not None}
    try:
        settings = TrainingSettings(**overrides)
    except ValueError as error:
        return str(error)
    return (
        settings
        if settings.k <= total
        else f"k is {settings.k}, above the {total} points"
    )


def _train(
    wanted: Sequence[TrainingSettings],
    points: DataFrame,
    distinct_points: DataFrame,
    width: int,
) -> list[TrainingResult]:
    seeds = [settings.seed for settings in wanted]
    samples_by_seed = sample_initial_centers(
        points, max(settings.k for settings in wanted), seeds, width
    )
    initial_centers = [
        samples_by_seed[settings.seed].first(settings.k) for settings in wanted
    ]
    jobs = [
        (settings, start.centers) for settings, start in zip(wanted, initial_centers)
    ]
    runs = train_runs(distinct_points, jobs, width)
    if isinstance(runs[0], TableKMeansRun):
        return [_result_from_table_run(initial_centers[0], runs[0], points)]
    costs = [
        result.cost
        for result in score(distinct_points, [run.centers for run in runs], "weight")
    ]
    return list(map(_result_from_local_run, initial_centers, runs, costs))


def _result_from_local_run(
    start: InitialCenters, run: KMeansRun, cost: float
) -> TrainingResult:
    sizes = run.steps[-1].n.tolist() if run.steps else None
    centers = run.centers.vectors.tolist()
    return TrainingResult(
        run.centers, (start.ids, centers, sizes, len(run.steps), cost)
    )


def _result_from_table_run(
    start: InitialCenters, run: TableKMeansRun, points: DataFrame
) -> TrainingResult:
    def collect_in_cluster_order(column: str) -> Column:
        entry = F.when(F.isnotnull(column), F.struct("cluster_id", column))
        return F.sort_array(F.collect_list(entry))[column]

    # Union the inputs and aggregate once, because joining the collected arrays would broadcast them.
    dfs = [start.centers["cluster_id", "id"], run.centers["cluster_id", "center"]]
    dfs += [step["cluster_id", "n"] for step in run.steps[-1:]]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    cost = compute_assignment_costs(
        with_nearest_center(points, run.centers, run.width)
    ).first()
    model_columns = (
        collect_in_cluster_order("id"),
        collect_in_cluster_order("center"),
        collect_in_cluster_order("n") if run.steps else F.lit(None),
    )
    summary = unioned.agg(
        *model_columns, F.lit(len(run.steps)), F.lit(cost.squared_cost)
    )
    return TrainingResult(run.centers, summary)
