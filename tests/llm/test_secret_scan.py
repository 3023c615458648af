"""Secret scans: candidates, false-positive removal on unseen findings, odd rows."""

import random

from racelake.llm import secret_scan


def made_up_findings(seed, n):
    """Invented keys and harmless lookalikes; none is or was a real credential."""
    pick = random.Random(seed)
    key = lambda size: "".join(pick.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=size))
    code = lambda size: f"{pick.getrandbits(4 * size):0{size}x}"
    shapes = [
        (1, lambda: f"password={key(20)}"), (1, lambda: f'token = "{code(40)}"'), (1, lambda: f"api_key: {key(32)}"),
        (0, lambda: f"commit {code(40)}"), (0, lambda: f"md5: {code(32)}"), (0, lambda: f"password=changeme{pick.randrange(99)}"), (0, lambda: f"id={code(8)}-{code(4)}-{code(12)}"),
    ]
    return [(f"some text {make()} more", "src/main.py", label) for _ in range(n) for label, make in [pick.choice(shapes)]]


def test_assigned_values_are_found_whole():
    # Invented passwords; none is or was a real credential.
    cases = {
        "password=p@ssw0rd!23": "p@ssw0rd!23",
        "a password=Tr0ub4dor&3xyz b": "Tr0ub4dor&3xyz",
        "note: password=hunter22": "hunter22",
        "note: password: hunter22": "hunter22",
        "password = 'two words, 9 more' b": "two words, 9 more",
        "password: abc:def=12345": "abc:def=12345",
        "?user=bob&password=p@ssw0rd!23&x=1": "p@ssw0rd!23",
        '{"a":1,"password":"hunter22","b":2}': "hunter22",
        'send -d "password=hunter22" now': "hunter22",
        "v12345678/password=hunter22": "hunter22",
    }
    for text, secret in cases.items():
        found = [text[start:stop] for start, stop, name in secret_scan.find_candidates(text) if name == "password"]
        assert found == [secret], text


def test_long_runs_are_found_whole():
    # Invented runs of key characters.
    for run in ("aB3-" * 5_000, "a" * 600 + "1", "7" * 600 + "x"):
        for text, name in ((f"see {run} here", ""), (f"token={run} here", "token")):
            assert [(text[a:b], n) for a, b, n in secret_scan.find_candidates(text)] == [(run, name)]
    assert secret_scan.features("aB3-" * 5_000, "", "", "")[:4] == [20_000, 0.5, 0.25, 0.25]


def test_unseen_findings_are_told_apart(spark):
    model = secret_scan.train(spark.createDataFrame(made_up_findings(1, 1500), "text string, path string, label int"))
    unseen = made_up_findings(2, 400)
    rows = [(i, text, path, "clash") for i, (text, path, _) in enumerate(unseen)]
    odd = [(1000, None, "a", ""), (1001, "", None, ""), (1002, "a" * 300_000, "a", ""), (1003, "-" * 100_000 + "1", "a", "")]
    found = secret_scan.scan(spark.createDataFrame(rows + odd, "doc_id long, text string, path string, features string"), model)
    ids = {r.doc_id for r in found.collect()}
    right = sum((i in ids) == bool(label) for i, (_, _, label) in enumerate(unseen))
    assert right >= 0.97 * len(unseen) and not ids & {1000, 1001, 1002}
    for r in found.collect():
        assert unseen[r.doc_id][0][r.start :].startswith(r.secret)
    assert secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string, path string, x string").limit(0), model).count() == 0


def test_nothing_is_learned_from_one_label(spark):
    documents = spark.createDataFrame([(1, "password=p@ssw0rd!23", "a")], "doc_id long, text string, path string")  # invented
    for findings in ([], [f for f in made_up_findings(1, 50) if f[2] == 0], [("no candidate", "a", 1)] * 3):
        model = secret_scan.train(spark.createDataFrame(findings, "text string, path string, label int"))
        found = secret_scan.scan(documents, model)
        assert model is None and found.count() == 0 and found.columns == ["doc_id", "start", "secret", "probability"]
