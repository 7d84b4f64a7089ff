"""Execute the steps of a job spec in order."""

from collections.abc import Callable
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Self

from py4j.protocol import Py4JJavaError

from loadwright.errors import JobFailed
from loadwright.plans.process_log import ProcessLog, RunLog
from loadwright.plans.spec import JobSpec, Step
from loadwright.sources.connections import Connections
from loadwright.sources.store import Store, make_idempotency_key


class StepOutcome(NamedTuple):
    """Row counts for a completed step. ``rows_before`` and ``rows_after`` are None unless requested."""

    step: int
    target_table: str
    rows_before: int | None
    rows_fetched: int
    rows_deleted: int
    rows_after: int | None


@dataclass
class JobOutcome:
    """The result of a job run. ``steps`` lists the steps that completed, including their post statements."""

    run_id: str
    process_id: str | None = None
    steps: list[StepOutcome] = field(default_factory=list)
    error: str | None = None

    @property
    def status(self) -> str:
        """The run status: 'succeeded' or 'failed'."""
        return "succeeded" if self.error is None else "failed"

    def or_raise(self) -> Self:
        """Return this outcome if the job succeeded; otherwise raise ``JobFailed``."""
        if self.error is not None:
            raise JobFailed(
                f"process {self.process_id} failed after {len(self.steps)} steps: {self.error}"
            )
        return self


@dataclass(frozen=True)
class JobRunner:
    """Runs job specs against a set of connections and logs their progress.

    ``is_stopping`` returns whether an external shutdown is in progress. With ``count_targets``, each
    step also counts the rows in its target table before and after the load.
    """

    connections: Connections
    log: ProcessLog
    is_stopping: Callable[[], bool]
    count_targets: bool = False

    def run(self, spec_json: str | None, job_id: str | None = None) -> JobOutcome:
        """Run a job spec given as a JSON string.

        On failure, the job stops at the failing step without rolling back earlier work, and the error
        is recorded in the outcome. Errors during shutdown are re-raised, since the job has no outcome
        yet. Rerunning with the same ``job_id`` skips loads and statements that were already applied.
        """
        run_log = self.log.open_run(None)
        outcome = JobOutcome(run_log.run_id)
        try:
            spec = JobSpec.parse(spec_json)
            run_log.process_id = outcome.process_id = spec.process_id
            if steps := spec.steps():
                run_log.note("start")
            # Keep connections open across steps so statements can share session state.
            with ExitStack() as stack:
                for step in steps:
                    for profile_name in (step.source, step.target):
                        stack.enter_context(
                            closing(self.connections.store(profile_name))
                        )
                    outcome.steps.append(self._run_step(step, run_log, job_id))
        except Exception as error:
            if self.is_stopping():
                raise
            outcome.error = get_error_message(error)
            run_log.note("failure", error=outcome.error)
        else:
            run_log.note("success")
        return outcome

    def _run_step(self, step: Step, run_log: RunLog, job_id: str | None) -> StepOutcome:
        # Resolve everything up front so an invalid step fails before its pre statements run.
        source = self.connections.store(step.source)
        target = self.connections.store(step.target)
        load = step.load(self.connections.profile(step.target))
        query = step.query
        split = step.split(self.connections.profile(step.source))
        log_event = partial(run_log.note, step=step.number)

        def run_once[T](operation: str, action: Callable[[Store], T]) -> T:
            return (
                target.once(
                    make_idempotency_key(job_id, step.number, operation), action
                )
                if job_id
                else action(target)
            )

        def execute_batch(phase: str, start_index: int, store: Store) -> int:
            log_event(phase, statement=start_index)
            executed_count = store.execute_leading(step.statements(phase)[start_index:])
            for index in range(start_index + 1, start_index + executed_count):
                log_event(phase, statement=index)
            return executed_count

        def run_statements(phase: str) -> None:
            index = 0
            while index < len(step.statements(phase)):
                index += run_once(
                    f"{phase}-{index}", partial(execute_batch, phase, index)
                )

        run_statements("pre")
        rows_before = (
            target.table(load.table).row_count() if self.count_targets else None
        )
        rows_fetched, rows_deleted = run_once(
            "load",
            lambda store: load.from_query(source, query, store, split, log_event),
        )
        rows_after = (
            target.table(load.table).row_count() if self.count_targets else None
        )
        run_statements("post")
        return StepOutcome(
            step.number, load.table, rows_before, rows_fetched, rows_deleted, rows_after
        )


def get_error_message(error: Exception) -> str:
    """Return the full error message without the JVM stack trace."""
    if isinstance(error, Py4JJavaError):
        return error.java_exception.toString()
    return str(error) or type(error).__name__
