SELECT * FROM {{stock_movement_lines}} WHERE Agenda = 'příjemky'
