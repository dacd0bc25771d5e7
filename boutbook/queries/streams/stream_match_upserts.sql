SELECT match_id, sex.cleaned() AS sex, div.cleaned() AS div, year, w_wrestler_id, l_wrestler_id,
    w_first.cleaned() AS w_first, w_last.cleaned() AS w_last, w_school.cleaned() AS w_school,
    l_first.cleaned() AS l_first, l_last.cleaned() AS l_last, l_school.cleaned() AS l_school,
    round.cleaned() AS round, type.cleaned() AS type, w_score, l_score, min, sec,
    ot.cleaned() AS ot, w_seed, l_seed, type_notes.cleaned() AS type_notes,
    notes.cleaned() AS notes, wt.cleaned() AS weight, update_id, entered_at
FROM deciding_updates WHERE NOT deleted
