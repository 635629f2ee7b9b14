"""Parameter checks of the common-word jobs."""

import pytest

from lexoverlap.plans import common


def test_parameters_are_checked(spark, data_root):
    tables = f"{data_root}/sf0.001"
    with pytest.raises(ValueError):
        common.top_common_words(spark, tables, a=1, b=1)
    with pytest.raises(ValueError):
        common.top_common_words(spark, tables, k=0)
