import inspect
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.rows import SIMPLE_MODELS
from tests.support import AFTER_COMMIT_HOOKS, data_folder
from trapline.session import build_session, run_concurrently
from trapline.sources import store

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    # The tests compile thousands of short-lived plans; the JVM's optimising compiler only slows them down.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    # Allow the sessions cloned by streaming queries to share generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a non-UTC zone with daylight saving to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}

SHARED_FIXTURES = {"spark", "small_dir", "medium_dir", "odd_dir", "empty_dir"}

OUTCOMES = pytest.StashKey[dict]()
REQUEST = pytest.StashKey[pytest.FixtureRequest]()


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def watched_commits():
    original_commit = store.Store.commit

    def commit_with_hook(self, *changes, batch=None):
        original_commit(self, *changes, batch=batch)
        if hook := AFTER_COMMIT_HOOKS.get(self.folder.path.removeprefix("file:")):
            hook(self, batch)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store.Store, "commit", commit_with_hook)
        yield


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory in which only the models are populated."""
    return data_folder(tmp_path_factory.mktemp("empty"), model_trees=SIMPLE_MODELS)


def build_tmp_fixtures(tmp_path: Path) -> dict:
    """Build the values of the fixtures that only name or populate directories under a test's ``tmp_path``."""
    return dict(
        tmp_path=tmp_path,
        out=str(tmp_path / "out"),
        tables=partial(data_folder, tmp_path / "data"),
    )


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes the given rows to a per-test data directory."""
    return build_tmp_fixtures(tmp_path)["tables"]


@pytest.fixture
def out(tmp_path) -> str:
    return build_tmp_fixtures(tmp_path)["out"]


@pytest.fixture
def files_read(out, monkeypatch) -> list[set[str]]:
    """Record, for each commit, which pre-existing table files in the output directory were read for it."""
    read_since_commit = set()
    original_read_files = store.read_files
    original_commit = store.Store.commit

    def read_files_spy(spark, table, *paths):
        read_since_commit.update(
            (df := original_read_files(spark, table, *paths)).inputFiles()
        )
        return df

    def commit_spy(self, *changes, **options):
        existing_files = {path.name for path in Path(out).rglob("part-*")}
        original_commit(self, *changes, **options)
        reads_per_commit.append(
            {file for file in read_since_commit if Path(file).name in existing_files}
        )
        read_since_commit.clear()

    class ReadLog(list):
        def clear(self):
            read_since_commit.clear()
            super().clear()

    reads_per_commit = ReadLog()
    monkeypatch.setattr(store, "read_files", read_files_spy)
    monkeypatch.setattr(store.Store, "commit", commit_spy)
    return reads_per_commit


def run_tests_concurrently(
    request: pytest.FixtureRequest, build_calls: Callable[[], dict], at_once: int
) -> None:
    """Run a group of tests concurrently on first use, since running them serially would leave most cores idle.

    Outcomes are cached per test, so each test still passes or fails individually.
    """
    spark = request.getfixturevalue("spark")
    outcomes = request.session.stash.setdefault(OUTCOMES, {})

    def capture_failure(call: Callable[[], None]) -> BaseException | None:
        spark.builder.getOrCreate()
        try:
            return call()
        except (Exception, pytest.fail.Exception) as exc:
            return exc

    if request.node not in outcomes:
        calls_by_test = build_calls()
        outcomes.update(
            zip(
                calls_by_test,
                run_concurrently(
                    spark, capture_failure, calls_by_test.values(), at_once
                ),
            )
        )
    if outcomes[request.node]:
        raise outcomes[request.node]


def get_test_params(test: pytest.Function) -> dict:
    return dict(test.callspec.params) if hasattr(test, "callspec") else {}


@pytest.fixture
def together(request):
    """Run a check concurrently for all selected cases of a parametrised test, with ``folder`` resolved to its path."""

    def bind_params(
        check: Callable[..., None], case: pytest.Function
    ) -> Callable[[], None]:
        params = get_test_params(case)
        return partial(
            check,
            **params
            | {
                key: request.getfixturevalue(params[key])
                for key in params.keys() & {"folder"}
            },
        )

    cases = [test for test in request.session.items if test.obj is request.function]
    return lambda check: run_tests_concurrently(
        request, lambda: {case: bind_params(check, case) for case in cases}, at_once=12
    )


def get_fixture_names(test: pytest.Function) -> set[str]:
    return (
        set(inspect.signature(test.function).parameters) - get_test_params(test).keys()
    )


def is_independent(test: pytest.Function) -> bool:
    """Return whether a Spark test uses no patching or capture fixtures and is therefore safe to run concurrently."""
    has_samples = "TEST_DATA_DIR" in os.environ
    return (
        has_samples
        and {"spark"}
        <= get_fixture_names(test)
        <= SHARED_FIXTURES | build_tmp_fixtures(Path()).keys()
    )


@pytest.fixture(autouse=True)
def keep_request(request):
    request.node.stash[REQUEST] = request


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all independent tests concurrently when pytest reaches the first one."""
    if not is_independent(pyfuncitem):
        return None
    request = pyfuncitem.stash[REQUEST]

    def bind_fixtures(test: pytest.Function) -> Callable[[], None]:
        tmp_fixtures = build_tmp_fixtures(
            request.getfixturevalue("tmp_path_factory").mktemp("test")
        )
        fixtures = {
            name: (
                tmp_fixtures[name]
                if name in tmp_fixtures
                else request.getfixturevalue(name)
            )
            for name in get_fixture_names(test)
        }
        return partial(test.function, **fixtures, **get_test_params(test))

    independent_tests = filter(is_independent, request.session.items)
    run_tests_concurrently(
        request,
        lambda: {test: bind_fixtures(test) for test in independent_tests},
        at_once=7,
    )
    return True
