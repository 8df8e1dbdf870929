"""bruisewatch: Spark jobs for motion-sensor telemetry from fruit-grading lines.

A sensor rides inside a fruit through a grading line. Gateways forward its
packets, a broker lands them as messages, and a point store keeps the decoded
readings. This package turns those raw tables into calibrated series, splits
each run into line zones by change-point detection, and reports how hard,
where and how often the fruit is hit, together with radio-link and battery
studies. Every function is a DataFrame transformation, so one job handles a
whole fleet of devices and recordings on any Spark cluster.
"""

__all__ = ["session", "schemas"]
