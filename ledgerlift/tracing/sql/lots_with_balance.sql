SELECT db_id, refag, vcislo, datexp, stavvc FROM card_lots WHERE stavvc <> 0
