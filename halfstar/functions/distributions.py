"""Student's t critical values for confidence bands, which Spark SQL does not provide."""

import math

import numpy as np

QUADRATURE_NODES = 96
NEWTON_STEPS = 40


def student_t_critical(confidence: float, dof: float) -> float:
    """Return ``t`` such that ``P(|T| < t) = confidence``, for ``dof >= 1`` degrees of freedom (may be fractional).

    Substituting ``t = sqrt(dof) * tan(angle)`` makes the density a power of ``cos(angle)``. Its integral
    is concave, so Newton's method converges monotonically from zero.
    """
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_NODES)
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )

    def density(angle):
        return scale * np.cos(angle) ** (dof - 1)

    angle = 0.0
    for _ in range(NEWTON_STEPS):
        coverage = angle / 2 * weights @ density((nodes + 1) * angle / 2)
        angle += (confidence - coverage) / density(angle)
    return math.sqrt(dof) * math.tan(angle)
