"""Direct-hire result codes against a sequential brute force (documents,
names and jobs are made up for the tests)."""

import random

from builders import D, Feed
from paygrid.operators import roster as ros


def brute_force(rows, known_jobs):
    ok_docs, ok_names, out = set(), set(), {}
    for r in sorted(rows, key=lambda r: (r["op_date"], r["feed_file"], r["seq"])):
        doc = r["document"].rstrip() if r["document"] is not None else None
        name = r["name"].rstrip().lower() if r["name"] is not None else None
        if doc is not None and doc in ok_docs:
            code = 50004
        elif name is not None and name in ok_names:
            code = 50005
        elif r["job_name"] is None or r["job_name"].rstrip().lower() not in known_jobs:
            code = 50008
        else:
            code = 0
            if doc is not None:
                ok_docs.add(doc)
            if name is not None:
                ok_names.add(name)
        out[(r["feed_file"], r["seq"])] = code
    return out


def test_hire_codes_brute_force(spark):
    rnd = random.Random(7)
    f = Feed()
    docs = [f"{100 + i}" for i in range(12)] + ["105 ", None]
    names = ["Ana", "ana ", "Luis", "Marta", "Pia", None]
    jobs = ["Job 1", "job 2 ", "Unknown job", None]
    for i in range(120):
        day = D(2026, 4, 1 + rnd.randrange(0, 20))
        f.hire(day, rnd.choice(docs), rnd.choice(names), job=rnd.choice(jobs),
               feed_file=f"site{rnd.randrange(2)}/ops_{day:%Y%m%d}.xml")
    m = f.model(spark)
    got = {(r.feed_file, r.seq): r.code for r in ros.hire_result_codes(m.tables["hire_op"], m.jobs).collect()}
    known = {f"job {i}" for i in range(1, 11)}
    assert got == brute_force(f.rows["hire_op"], known)


def test_a_long_chain_of_competing_requests(spark):
    # Each request shares its document with the one before and its name with the one after.
    f = Feed()
    for i in range(300):
        f.hire(D(2026, 4, 2), f"{i // 2}", f"Name {(i + 1) // 2}")
    f.hire(D(2026, 4, 2), None, "Name 3")
    f.hire(D(2026, 4, 2), None, None)
    m = f.model(spark)
    got = {(r.feed_file, r.seq): r.code for r in ros.hire_result_codes(m.tables["hire_op"], m.jobs).collect()}
    assert got == brute_force(f.rows["hire_op"], {"job 1"})
