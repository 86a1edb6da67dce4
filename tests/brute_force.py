"""Brute-force reference implementations of the library's optimised algorithms."""

import numpy as np


def grid_to_degrees(
    easting: np.ndarray, northing: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert grid coordinates by textbook iteration, sharing no formulas with the library."""
    a = 6377563.396
    b = 6356256.909
    scale = 0.9996012717
    origin_lat = np.radians(49)
    e2 = 1 - (b / a) ** 2
    n = (a - b) / (a + b)
    phi, arc = np.full(len(easting), origin_lat), 0.0
    for _ in range(12):
        phi = phi + (northing + 100000 - arc) / (a * scale)
        lat_diff = phi - origin_lat
        lat_sum = phi + origin_lat
        arc = (b * scale) * (
            (1 + n + 1.25 * n**2 + 1.25 * n**3) * lat_diff
            - (3 * n + 3 * n**2 + 21 / 8 * n**3) * np.sin(lat_diff) * np.cos(lat_sum)
            + 15 / 8 * (n**2 + n**3) * np.sin(2 * lat_diff) * np.cos(2 * lat_sum)
            - 35 / 24 * n**3 * np.sin(3 * lat_diff) * np.cos(3 * lat_sum)
        )
    normal_radius = a / np.sqrt(1 - e2 * np.sin(phi) ** 2)
    ratio = (1 - e2 * np.sin(phi) ** 2) / (1 - e2)
    t2 = np.tan(phi) ** 2
    d = (easting - 400000) / (normal_radius * scale)
    lat = phi - np.tan(phi) * ratio * (
        d**2 / 2
        - d**4 / 24 * (4 + 3 * t2 + ratio - 9 * t2 * (ratio - 1))
        + d**6 / 720 * (61 + 90 * t2 + 45 * t2**2)
    )
    lon = np.radians(-2) + (
        d
        - d**3 / 6 * (ratio + 2 * t2)
        + d**5 / 120 * (5 + 28 * t2 + 24 * t2**2)
        - d**7 / 5040 * (61 + 662 * t2 + 1320 * t2**2 + 720 * t2**3)
    ) / np.cos(phi)

    normal_radius = a / np.sqrt(1 - e2 * np.sin(lat) ** 2)
    direction = [
        np.cos(lat) * np.cos(lon),
        np.cos(lat) * np.sin(lon),
        (1 - e2) * np.sin(lat),
    ]
    point = (normal_radius * np.stack(direction)).T
    rotation = np.cross(np.radians(np.array([0.150, 0.247, 0.842]) / 3600), point)
    x, y, z = ([446.448, -125.157, 542.060] + (1 - 20.489e-6) * point + rotation).T

    e2 = 1 - (1 - 1 / 298.257223563) ** 2
    for _ in range(12):
        normal_radius = 6378137 / np.sqrt(1 - e2 * np.sin(lat) ** 2)
        lat = np.arctan2(z + e2 * normal_radius * np.sin(lat), np.hypot(x, y))
    return np.degrees(lat), np.degrees(np.arctan2(y, x))


def find_nearest_points(locations: list[tuple], points: list[tuple]) -> list[tuple]:
    """Find each location's nearest point and distance in km, given (id, lat, lon) rows."""
    points = sorted(points)
    lat, lon = np.radians([point[1:] for point in points]).T
    matches = []
    for location_id, *position in sorted(locations):
        query_lat, query_lon = np.radians(position)
        lon_term = np.cos(lat) * np.cos(query_lat) * np.sin((lon - query_lon) / 2) ** 2
        haversine = np.minimum(np.sin((lat - query_lat) / 2) ** 2 + lon_term, 1)
        distances = 2 * 6371 * np.arcsin(np.sqrt(haversine))
        matches.append((location_id, points[distances.argmin()][0], distances.min()))
    return matches


def connected_components(points: list[tuple], radius: float) -> list[tuple]:
    """Label each (id, x, y) point with the minimum id in its connected component."""
    points = sorted(points)
    xy = np.array([point[1:] for point in points])
    labels = {}
    for start, (min_id, _, _) in enumerate(points):
        frontier = [] if start in labels else [start]
        while frontier:
            for neighbour in np.flatnonzero(
                ((xy - xy[frontier.pop()]) ** 2).sum(axis=1) <= radius**2
            ):
                if neighbour not in labels:
                    labels[neighbour] = min_id
                    frontier.append(neighbour)
    return [(point[0], labels[index]) for index, point in enumerate(points)]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def cluster_means(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cluster_ids = np.unique(labels)
    return cluster_ids, np.array(
        [points[labels == label].mean(axis=0) for label in cluster_ids]
    )


def within_squares(points: np.ndarray, labels: np.ndarray) -> float:
    cluster_ids, means = cluster_means(points, labels)
    return ((points - means[np.searchsorted(cluster_ids, labels)]) ** 2).sum()


def fit_kmeans(points: np.ndarray, n_clusters: int, seed: int) -> np.ndarray:
    """Return labels from k-means++ initialisation and Lloyd's algorithm run to convergence."""
    rng = np.random.default_rng(seed)
    centroids = points[rng.integers(len(points), size=1)]
    while len(centroids) < n_clusters:
        cost = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=cost / cost.sum())]]
        )
    labels = None
    while not np.array_equal(
        labels, labels := squared_distances(points, centroids).argmin(axis=1)
    ):
        cluster_ids, means = cluster_means(points, labels)
        centroids[cluster_ids] = means
    return labels
