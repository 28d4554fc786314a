SELECT * FROM violation_gen_duty_std
