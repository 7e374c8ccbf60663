"""Synthetic edge-case rows for every input table. Some are intentionally malformed."""

import json

from tests.helpers import delete, make_line, make_message, timestamp_at, make_post

TEXTS = [
    "",
    "#",
    "#a #a b",
    "#a, #A ##a #a#b (#a x#a ＃a",
    "  #x ",
    "a\x0b#b\x0c#c\r\n#d\t#e",
    "#c #d #c　#d  #e \x85#f \x1c#g",
    '#"quoted" #back\\slash #sl/ash #\x01 #\x1f #\x7f #\x08',
    "#～ #\U0001f600",
    "#Café #café! #CAFÉ? #İstanbul #Straße #_",
    "#" + "long" * 3000,
]

LINES = [
    "",
    " \t\r",
    "\x0c",
    "null",
    "7",
    '"text"',
    '[{"id":1,"text":"#list"}]',
    "<html>busy</html>",
    "{}",
    '{"id":1,"text":"#cut',
    '{"id":1,"text":"#junk"} junk',
    '{"id":1,"text":"#two"}{"id":2,"text":"#two"}',
    '{"id":1,"text":"#comma"},1',
    '{"id":1,"text":"#bracket"}]',
    "{'id':1,'text':'#single'}",
    ' {"text":"#\\u00e9 \\ud83d\\ude00\\t#tab","id":-1,"lang":7}\r',
    '{"id":9223372036854775807,"text":""}',
    '{"id":9223372036854775808,"text":"#huge"}',
    '{"id":1.0,"text":"#decimal"}',
    '{"id":1e3,"text":"#exponent"}',
    '{"id":"1","text":"#quoted"}',
    '{"id":true,"text":"#boolean"}',
    '{"id":1,"text":5}',
    '{"id":1,"text":null}',
    '{"id":1,"text":["#list"]}',
    '{"ID":1,"Text":"#upper"}',
    '{"id":2,"text":"#a","lang":"","user":"word","created_at":"word","place":[1]}',
    '{"id":3,"text":"#a","user":{"id":"7","followers_count":3},"place":{"country_code":1}}',
    '{"id":4,"text":"#a","created_at":"Wed Apr 30 21:01:43 +0000 2025","in_reply_to_status_id":3}',
    '{"id":5,"text":"#a","created_at":"Wed Feb 30 21:01:43 +0000 2025","extra":1e400}',
    '{"retweeted_status":{"id":6,"text":"#inner"},"id":7,"text":"#outer"}',
    '{"retweeted_status":{"id":6,"text":"#inner"}}',
    '{"delete":{"status":{"id":4,"user_id":9}}}',
    '{"delete":{"status":{"id":"4"}}}',
    '{"delete":{"status":{"id":4}},"id":8,"text":"#both"}',
    '{"limit":{"track":5}}',
    '{"limit":{"track":"5"},"warning":{"percent_full":80}}',
    '{"warning":false}',
    '{"disconnect":null}',
]

BOARDS = [
    None,
    "",
    "null",
    "{}",
    " [\n] ",
    "[] []",
    '[{"tag":"#cut","count":',
    '[{"count":1,"tag":"#\\u00e9"},{"tag":"#up","count":2}]',
    '[{"tag":"#twice","count":2},{"tag":"#twice","count":0}]',
    '[{"tag":"plain","count":"2"},{"tag":5,"count":1.5},null,7,[],{}]',
    json.dumps([{"tag": f"#{rank}", "count": 20 - rank} for rank in range(12)]),
]

LANGUAGE_BOARDS = [
    '[{"topTags":[{"tag":"#none","count":1}]},{"lang":7,"topTags":[{"tag":"#n","count":1}]}]',
    '[{"lang":"en","topTags":[{"tag":"#first","count":1}]},'
    '{"lang":"en","topTags":[{"tag":"#last","count":1}]},'
    '{"lang":"es","topTags":[{"tag":"#gone","count":1}]}]',
    '[{"lang":"es"},{"lang":"fr","topTags":"word"},{"lang":"EN","topTags":{}},null,3]',
]


def posts() -> list[dict]:
    return (
        _text_variant_posts()
        + _redelivered_posts()
        + _boundary_and_late_posts()
        + _reply_thread_posts()
        + _spam_campaign_posts()
    )


def deletes() -> list[dict]:
    boundary_deletes = [
        delete(second, 1) for second in (39.999999, 40, 40, 700, 700.000001)
    ]
    return [*boundary_deletes, delete(-4000, 2), delete(0, 404)]


def lines() -> list[dict]:
    return [make_line(index * 2.5, text) for index, text in enumerate(LINES * 2)]


def messages() -> list[dict]:
    events = [("browser", None), ("TOPTAGS", "[]")]
    events += [("topTags", board) for board in BOARDS]
    events += [("topTagByLangs", board) for board in BOARDS + LANGUAGE_BOARDS]
    simultaneous_messages = [make_message(0, *event) for event in events * 5]
    staggered_messages = [
        make_message(index * 10, *event, 2) for index, event in enumerate(events * 9)
    ]
    return [
        *simultaneous_messages,
        *staggered_messages,
        make_message(0, "hello", server_id=3),
    ]


def _text_variant_posts() -> list[dict]:
    places = [
        None,
        {},
        {"country_code": ""},
        {"country_code": "JP"},
        {"country_code": "jp"},
    ]
    return [
        make_post(1000 + 70 * index, text, lang, place=place)
        for index, text in enumerate(TEXTS)
        for lang, place in zip(("en", None, "", "und", "EN"), places)
    ]


def _redelivered_posts() -> list[dict]:
    original_post = make_post(100, "#again #again", post_id=1, followers=5)
    updated_post = make_post(4000, "#changed", "es", post_id=3, followers=None)
    return [
        original_post,
        original_post,
        original_post | {"received_at": timestamp_at(101), "followers": 6},
        make_post(0, "#doomed", post_id=2),
        make_post(100, "untagged at first", post_id=3, followers=1),
        updated_post,
        updated_post,
    ]


def _boundary_and_late_posts() -> list[dict]:
    boundary_posts = [
        make_post(second, "#edge") for second in (0, 4.999999, 5, 65, 125.000001, 3600)
    ]
    delays = (120, 120.000001, -0.5, -4000, 200_000)
    return boundary_posts + [
        make_post(300, "#delay", created_at=timestamp_at(300 - delay))
        for delay in delays
    ]


def _reply_thread_posts() -> list[dict]:
    parent_ids = {10: 10, 11: 12, 12: 11, 13: 12, -14: 404} | {
        n: n - 1 for n in range(101, 140)
    }
    return [
        make_post(400 + post_id, "#thread", post_id=post_id, reply_to_id=parent_id)
        for post_id, parent_id in parent_ids.items()
    ]


def _spam_campaign_posts() -> list[dict]:
    many_tags = " ".join(f"#wide{index}" for index in range(14))
    duplicate_text_posts = [
        make_post(2000 + 60 * index, "buy #now #cheap") for index in range(5)
    ]
    return [
        *duplicate_text_posts,
        make_post(2300.000001, "buy #now #cheap"),
        *(make_post(2500, many_tags) for _ in "abc"),
    ]
