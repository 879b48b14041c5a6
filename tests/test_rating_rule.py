"""Properties of the rating rule's fast paths against the plain sequential fold."""

from hypothesis import given, settings, strategies as st

from drivesense.functions import rating as rule

scores = st.lists(st.floats(min_value=700.0, max_value=1000.0, allow_nan=False), min_size=1,
                  max_size=400)
ratings = st.one_of(st.integers(min_value=0, max_value=1400).map(float),
                    st.floats(min_value=-50.0, max_value=2000.0, allow_nan=False),
                    st.sampled_from([3.0e38, -3.0e38, 1.0e9, -1.0e9, 999.0, 1000.0, 939.5]))


@settings(max_examples=300, deadline=None)
@given(ratings, scores)
def test_day_summary_chains_like_fold(r0, s):
    assert rule.advance(r0, *rule.day_summary(s)) == rule.fold(r0, s)[-1]


@settings(max_examples=200, deadline=None)
@given(ratings, st.lists(scores, min_size=1, max_size=4))
def test_days_chain_like_one_fold(r0, days):
    r = r0
    for day in days:
        r = rule.advance(r, *rule.day_summary(day))
    assert r == rule.fold(r0, [x for day in days for x in day])[-1]


@settings(max_examples=300, deadline=None)
@given(ratings, scores)
def test_replay_matches_fold(r, s):
    assert rule.replay(r, s) == rule.fold(r, s)


def test_perfect_scores_keep_999():
    assert rule.replay(999.0, [1000.0] * 50)[-1] == 999.0
