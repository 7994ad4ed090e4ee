"""A made-up paged API for tests: `fake://<total>` serves `total` invented records; with
`?fail=<skip>` the request at that offset fails, with `?nameless=1` no record has a number.
`fake://growing?folder=<path>` reads the total from the file `total` there and notes each
request for more than one record in a file of its own."""

import json
import urllib.parse
import uuid
from pathlib import Path


def serve(url: str, params: dict, timeout: float) -> str:
    parsed = urllib.parse.urlparse(url)
    if parsed.netloc == "broken":
        raise OSError("HTTP 503 service unavailable")
    options = dict(urllib.parse.parse_qsl(parsed.query))
    if params["$skip"] == int(options.get("fail", -1)):
        raise OSError("HTTP 503 service unavailable")
    if parsed.netloc == "growing":
        folder = Path(options["folder"])
        if params["$top"] > 1:
            (folder / f"{params['$skip']}-{params['$top']}-{uuid.uuid4().hex}").touch()
    total = int((folder / "total").read_text() if parsed.netloc == "growing" else parsed.netloc)
    top, skip = int(params["$top"]), int(params["$skip"])
    records = [{"disasterNumber": 1, "pwNumber": "" if "nameless" in options else str(i)} for i in range(skip, min(total, skip + top))]
    return json.dumps({"metadata": {"skip": skip, "top": top}, "PublicAssistanceFundedProjectsDetails": records})
