import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.whitening import Spectrum, secular_gaps, whiten


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 12), st.integers(0, 2**32 - 1), st.floats(-6, 6))
def test_secular_roots_are_eigenvalues(n, seed, power):
    rng = np.random.default_rng(seed)
    poles = np.cumsum(rng.uniform(0.01, 1, n))
    z = rng.uniform(0.05, 1, n) * 10**(power / 2)
    roots, gaps = secular_gaps(poles, z * z)
    want = np.linalg.eigvalsh(np.diag(poles) + np.outer(z, z))
    assert np.allclose(roots, want, rtol=1e-12, atol=1e-13 * want[-1])
    assert np.allclose(gaps, poles - roots[:, None], atol=1e-13 * want[-1])


def scatter(spectrum):
    return spectrum.basis * spectrum.roots @ spectrum.basis.T


def test_spectra_follow_the_vectors():
    """Made-up vectors, some repeated, some on a line, some far apart in length."""
    rng = np.random.default_rng(3)
    rows = rng.integers(-50, 50, (120, 7)).astype(float)
    rows[20:60] = rows[19]
    rows[60:70] = np.outer(np.arange(10), rows[5])
    rows[100] *= 1e4
    parts = [Spectrum.empty(7), Spectrum.empty(7)]
    for i, row in enumerate(rows):
        parts[i % 2].add_vectors(row, 1)
    parts[0].join(parts[1])
    whole = parts[0]
    centred = rows - rows.mean(axis=0)
    want = centred.T @ centred
    assert whole.n == 120 and np.allclose(whole.mean, rows.mean(axis=0))
    assert np.allclose(scatter(whole), want, atol=1e-10 * np.trace(want))
    assert np.allclose(whole.basis.T @ whole.basis, np.eye(7), atol=1e-10)


def test_whitened_matches_direct_decomposition(spark):
    """Made-up vectors with one repeated often and a column name that the result uses too."""
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0] + 1).tolist()
    rows += [rows[0]] * 200
    table = [(i, r, -1) for i, r in enumerate(rows)]
    table += [(900, None, 0), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (902, [float("nan")] * 6, 0), (903, [float("inf")] * 6, 0),
              (904, [], 0), (905, [1.0], 0)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, n int").repartition(5)
    got = sorted(whiten(df).collect(), key=lambda r: r["doc"]["vec_id"])
    x = np.floor(64 * np.array(rows)).astype(np.int64) + 1_000_000
    assert [r["doc"]["vec_id"] for r in got] == list(range(len(rows))) and got[0]["doc"]["n"] == -1
    roots, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got[0]["whitened"]) == 5, "no vector differs along the last axis"
    spots = np.array([r["whitened"] for r in got])
    want = ((x - x.mean(axis=0)) @ basis / np.sqrt(np.abs(roots) + 1e-300))[:, ::-1][:, :5]
    signs = np.sign((spots * want).sum(axis=0))
    assert np.allclose(spots * signs, want, atol=1e-7)
    assert [r["deviation"] for r in got] == ((len(x) * x - x.sum(axis=0))**2).sum(axis=1).tolist()
    assert np.allclose(got[0]["explained"], roots[::-1][:5] / roots.sum())
    assert 0 <= got[0]["identity_error"] < 1e-9


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).isEmpty()
    assert whiten(spark.createDataFrame([(1, None)], schema)).isEmpty()
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).isEmpty()
