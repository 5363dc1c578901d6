import numpy as np
import pytest

from cardpulse.llm.optimize import NotConverged, minimize

CURVATURES = np.array([1.0, 30.0, 900.0])


def bowl(point: np.ndarray) -> tuple[float, np.ndarray]:
    return CURVATURES @ (point - 2) ** 2, 2 * CURVATURES * (point - 2)


@pytest.mark.filterwarnings("error")
def test_converges_without_warnings():
    assert minimize(bowl, np.zeros(3), max_steps=100) == pytest.approx([2, 2, 2])


def test_warns_when_max_steps_is_reached():
    with pytest.warns(NotConverged, match="2 steps were not enough"):
        point = minimize(bowl, np.zeros(3), max_steps=2)
    assert bowl(point)[0] < bowl(np.zeros(3))[0]


def test_warns_when_line_search_fails():
    with pytest.warns(NotConverged, match="no step lowered the loss"):
        minimize(
            lambda point: (bowl(point)[0], -bowl(point)[1]), np.zeros(3), max_steps=100
        )
