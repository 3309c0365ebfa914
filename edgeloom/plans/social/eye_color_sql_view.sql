SELECT name, eye_color FROM people WHERE starts_with(eye_color, 'b')
