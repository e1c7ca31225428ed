"""A plain-Python polygon/box intersection, formulated differently from the Spark one.

Two closed regions share a point when a corner of one lies in the other, or two of their edges
cross or touch. Used only to check the Spark operators.
"""

from __future__ import annotations


def _on_segment(px, py, ax, ay, bx, by):
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)


def _orient(ax, ay, bx, by, cx, cy):
    v = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return (v > 0) - (v < 0)


def segments_touch(a, b, c, d):
    o1, o2 = _orient(*a, *b, *c), _orient(*a, *b, *d)
    o3, o4 = _orient(*c, *d, *a), _orient(*c, *d, *b)
    if o1 != o2 and o3 != o4:
        return True
    return (o1 == 0 and _on_segment(*c, *a, *b)) or (o2 == 0 and _on_segment(*d, *a, *b)) or \
        (o3 == 0 and _on_segment(*a, *c, *d)) or (o4 == 0 and _on_segment(*b, *c, *d))


def rings_of(parts):
    for part in parts:
        yield part


def point_in_polygon(px, py, rings):
    """Even-odd rule; points on an edge count as inside."""
    inside = False
    for r in rings:
        pts = list(zip(r[0::2], r[1::2]))
        for (ax, ay), (bx, by) in zip(pts, pts[1:]):
            if _on_segment(px, py, ax, ay, bx, by):
                return True
            if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
                inside = not inside
    return inside


def meets_box(parts, minx, miny, maxx, maxy):
    corners = [(minx, miny), (maxx, miny), (maxx, maxy), (minx, maxy)]
    box_edges = list(zip(corners, corners[1:] + corners[:1]))
    for rings in parts:
        if any(point_in_polygon(x, y, rings) for x, y in corners):
            return True
        for r in rings:
            pts = list(zip(r[0::2], r[1::2]))
            if any(minx <= x <= maxx and miny <= y <= maxy for x, y in pts):
                return True
            for a, b in zip(pts, pts[1:]):
                if any(segments_touch(a, b, c, d) for c, d in box_edges):
                    return True
    return False
