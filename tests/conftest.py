from tests.support.fixtures import (
    any_data_dir,
    any_size,
    as_if_huge,
    awkward_dir,
    empty_dir,
    losing_shuffle_output,
    sample_dir,
    spark,
)

__all__ = [
    "any_data_dir",
    "any_size",
    "as_if_huge",
    "awkward_dir",
    "empty_dir",
    "losing_shuffle_output",
    "sample_dir",
    "spark",
]
