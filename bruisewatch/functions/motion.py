"""Per-reading motion measures as Spark column expressions (no UDFs).

Sensor channels arrive as raw counts. These expressions convert them to
physical units and derive the impact measures used across the package:
magnitude, severity, class, direction, force and body orientation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sensor scale factors: counts per g of acceleration, counts per degree/s of rotation.
ACCEL_LSB = 4096.0
GYRO_LSB = 16.4
# Impact classes count how many of these magnitudes (g) are strictly exceeded.
IMPACT_THRESHOLDS = (1.0, 2.0, 3.0)
# Severity saturates at this magnitude (g).
CRITICAL_G = 4.0
# Fruit mass (kg) and standard gravity (m/s^2) for the impact force.
FRUIT_MASS_KG = 0.2
GRAVITY = 9.806


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm3(x, y, z) -> Column:
    """Euclidean norm; null when any component is null."""
    x, y, z = _c(x), _c(y), _c(z)
    return F.sqrt(x * x + y * y + z * z)


def accel_magnitude_g(x="accel_x", y="accel_y", z="accel_z", lsb: float = ACCEL_LSB) -> Column:
    """Acceleration magnitude in g from raw counts: |a| / lsb."""
    return norm3(x, y, z) / F.lit(lsb)


def gyro_magnitude_dps(x="gyro_x", y="gyro_y", z="gyro_z", lsb: float = GYRO_LSB) -> Column:
    """Angular-velocity magnitude in degrees per second from raw counts."""
    return norm3(x, y, z) / F.lit(lsb)


def impact_class(magnitude: str | Column, thresholds=IMPACT_THRESHOLDS) -> Column:
    """How many thresholds the magnitude strictly exceeds; null counts as 0."""
    m = _c(magnitude)
    expr = F.lit(0)
    for level, limit in enumerate(sorted(thresholds), start=1):
        expr = F.when(m > F.lit(limit), F.lit(level)).otherwise(expr)
    return F.when(m.isNull() | F.isnan(m), F.lit(0)).otherwise(expr).cast("int")


def impact_severity(magnitude: str | Column, critical: float = CRITICAL_G) -> Column:
    """Magnitude clipped to [0, critical] and scaled to [0, 1]; null stays null."""
    m = _c(magnitude)
    clipped = F.least(F.greatest(m, F.lit(0.0)), F.lit(critical)) / F.lit(critical)
    return F.when(m.isNull() | F.isnan(m), F.lit(None).cast("double")).otherwise(clipped)


def impact_force(magnitude: str | Column, mass_kg: float = FRUIT_MASS_KG,
                 gravity: float = GRAVITY) -> Column:
    """Force in newtons: magnitude (g) x gravity x mass."""
    return _c(magnitude) * F.lit(gravity) * F.lit(mass_kg)


def unit_direction(x: str | Column, y: str | Column, z: str | Column) -> list[Column]:
    """Unit vector of (x, y, z); (0, 0, 0) at zero length; null if any part is null."""
    x, y, z = _c(x), _c(y), _c(z)
    n = norm3(x, y, z)
    return [F.when(n.isNull(), F.lit(None).cast("double"))
            .when(n == 0, F.lit(0.0)).otherwise(v / n) for v in (x, y, z)]


def rotate_basis(qx, qy, qz, qw) -> dict[str, Column]:
    """The basis vectors rotated by a quaternion used as stored (not normalised).

    With u = (qx, qy, qz) and t = 2 (u x v), a vector v maps to v + w t + u x t.
    Returns ex_*, ey_*, ez_* columns; any null part makes all nine null.
    """
    x, y, z, w = _c(qx), _c(qy), _c(qz), _c(qw)
    any_null = x.isNull() | y.isNull() | z.isNull() | w.isNull()
    out: dict[str, Column] = {}
    for name, v in (("ex", (1.0, 0.0, 0.0)), ("ey", (0.0, 1.0, 0.0)), ("ez", (0.0, 0.0, 1.0))):
        vx, vy, vz = (F.lit(c) for c in v)
        tx = F.lit(2.0) * (y * vz - z * vy)
        ty = F.lit(2.0) * (z * vx - x * vz)
        tz = F.lit(2.0) * (x * vy - y * vx)
        rx = vx + w * tx + (y * tz - z * ty)
        ry = vy + w * ty + (z * tx - x * tz)
        rz = vz + w * tz + (x * ty - y * tx)
        for axis, value in zip("xyz", (rx, ry, rz)):
            out[f"{name}_{axis}"] = F.when(any_null, F.lit(None).cast("double")).otherwise(value)
    return out


def format_2dp(col: str | Column) -> Column:
    """Text of a double with exactly two decimals, halves away from zero."""
    return F.round(_c(col), 2).cast("decimal(38,2)").cast("string")
