"""Fixtures shared by all tests."""

import pytest

from gridprep.plans.export.jobs import export_all
from tests.awkward_study import write_edge_case_study
from tests.support import collect_sorted_rows, sample_folder, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_edge_case_study(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def exported(spark, awkward, tmp_path_factory):
    """Export the full edge-case study and return the output folder and row counts per case and file."""
    root = tmp_path_factory.mktemp("export")
    return root, {
        (case_id, name): n_rows
        for case_id, name, n_rows in collect_sorted_rows(
            export_all(spark, awkward, str(root))
        )
    }


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Parametrize a test over the sample and edge-case studies."""
    return request.getfixturevalue(request.param)
